"""Input tables and database setup for the queries."""

import datetime
import functools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.errors import KeyloomError
from keyloom.session import get_java_class
from keyloom.storage.database import DatabaseTable
from keyloom.storage.filesystem import join_path, qualify_path
from keyloom.storage.jdbc import Database
from keyloom.storage.scratch import create_scratch_folder
from keyloom.storage.table import StoredTable
from keyloom.storage.warehouse import Warehouse
from keyloom.streaming.runner import parquet_stream

SEED = 42
JDBC_SETTING = "spark.keyloom.jdbc"

# Explicit schemas avoid a schema inference job and are required for streaming reads.
SCHEMAS = {
    "left_numbers": schemas.LEFT_SCHEMA,
    "right_numbers": schemas.RIGHT_SCHEMA,
    "keyed_numbers": schemas.KEYED_SCHEMA,
    "daily_changes": schemas.CHANGES_SCHEMA,
    "base_csv_lines": schemas.EXTRACT_LINES_SCHEMA,
    "daily_files": schemas.UPLOADS_SCHEMA,
    "fixed_width_lines": schemas.FIXED_WIDTH_LINES_SCHEMA,
    "export_files": schemas.EXPORTS_SCHEMA,
}


def table_path(sf_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(sf_dir, f"{name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table, using its explicit schema if one is defined."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(sf_dir, name))


def stream_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return parquet_stream(spark, table_path(sf_dir, name), SCHEMAS[name])


def get_latest_batch_date(df: DataFrame) -> datetime.date:
    """Return the maximum ``batch_date``. Defaults to today for empty input, where any date gives the same result."""
    return df.select(F.max("batch_date")).first()[0] or datetime.date.today()


def create_live_table(warehouse: Warehouse, sf_dir: str) -> StoredTable:
    """Copy ``keyed_numbers`` into the warehouse, skipping validation because its key is known to be valid."""
    table = warehouse.table("numbers")
    table.replace(
        read_table(warehouse.spark, sf_dir, "keyed_numbers"),
        schemas.KEY,
        validate=False,
    )
    return table


def create_live_database_table(spark: SparkSession, sf_dir: str) -> DatabaseTable:
    """Create a database table seeded from ``keyed_numbers``."""
    table = new_database_table(spark)
    table.replace(
        read_table(spark, sf_dir, "keyed_numbers"), schemas.KEY, validate=False
    )
    return table


def new_database_table(spark: SparkSession) -> DatabaseTable:
    """Return a uniquely named table handle, configured by ``spark.keyloom.jdbc.url``, ``.user`` and ``.password``.

    Falls back to an embedded Derby database if no URL is set. That database is only visible to its own
    process, so it works in local mode but not on a cluster.
    """
    settings = {
        name: spark.conf.get(f"{JDBC_SETTING}.{name}", None)
        for name in ("url", "user", "password")
    }
    url = settings.pop("url") or _embedded_derby_url(spark)
    database = Database(
        spark, url, {name: value for name, value in settings.items() if value}
    )
    return DatabaseTable(database, f"numbers_{uuid.uuid4().hex}")


@functools.cache
def _embedded_derby_url(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise KeyloomError(
            f"set {JDBC_SETTING}.url to a database that the executors can reach"
        )
    folder = qualify_path(spark, create_scratch_folder(spark))
    if not folder.startswith("file:"):
        return "jdbc:derby:memory:keyloom;create=true"
    folder = folder.removeprefix("file:")
    properties = get_java_class(spark, "java.lang.System").getProperties()
    properties.putIfAbsent("derby.stream.error.file", join_path(folder, "derby.log"))
    return f"jdbc:derby:{join_path(folder, 'database')};create=true"
