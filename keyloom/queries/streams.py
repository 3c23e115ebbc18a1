"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.queries import sql_parts as sql
from keyloom.queries.inputs import create_live_table, read_table, stream_table
from keyloom.schemas import CHANGES_SCHEMA, KEY, MEASURES, ROW_INDEX
from keyloom.storage.warehouse import Warehouse
from keyloom.streaming import monitors
from keyloom.streaming.ingest import ingest_uploads
from keyloom.streaming.landing import land_by_date, read_landed


def incremental_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream of daily files into the live table and return it with each row's latest batch date."""
    warehouse = Warehouse.temporary(spark)
    table = create_live_table(warehouse, sf_dir)
    uploads = stream_table(spark, sf_dir, "daily_files")
    ingest_uploads(uploads, table, warehouse.quarantine, warehouse.path("checkpoint"))
    return table.read().select(KEY, ROW_INDEX, *MEASURES, "batch_date")


INCREMENTAL_INGEST_SQL = (
    f"WITH {sql.latest_upload_rows_ctes()} {sql.upsert_query(dated=True)}"
)


def stream_dated_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the change stream to a landing zone partitioned by date and return the deduplicated rows."""
    warehouse = Warehouse.temporary(spark)
    landing_path = warehouse.path("landing")
    land_by_date(
        stream_table(spark, sf_dir, "daily_changes"),
        landing_path,
        warehouse.path("checkpoint"),
    )
    return read_landed(spark, landing_path, CHANGES_SCHEMA)


STREAM_DATED_LANDING_SQL = f"WITH {sql.CHANGES_CTE} SELECT DISTINCT * FROM changes"


def stream_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running counts per date of changes with existing, new or null keys, and of late arrivals."""
    warehouse = Warehouse.temporary(spark)
    counts = warehouse.table("daily_counts")
    changes = stream_table(spark, sf_dir, "daily_changes")
    live_df = read_table(spark, sf_dir, "keyed_numbers")
    monitors.track_daily_counts(changes, live_df, counts, warehouse.path("checkpoint"))
    return counts.read()


STREAM_DAILY_COUNTS_SQL = """
SELECT batch_date, count(*) AS n_rows, count(live.id) AS n_existing, count(fresh.id) - count(live.id) AS n_new,
    count(*) - count(fresh.id) AS n_null_key, count(*) FILTER (landed_at::DATE > batch_date) AS n_late
FROM daily_changes fresh LEFT JOIN keyed_numbers live ON fresh.id = live.id GROUP BY batch_date"""


def stream_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate keys within each batch of the change stream."""
    warehouse = Warehouse.temporary(spark)
    violations = warehouse.table("key_violations")
    changes = stream_table(spark, sf_dir, "daily_changes")
    monitors.track_key_violations(
        changes, warehouse.table("seen_lines"), violations, warehouse.path("checkpoint")
    )
    return monitors.read_key_violations(violations)


STREAM_KEY_VIOLATIONS_SQL = """
SELECT batch_id, id, IF(id IS NULL, 'null_key', 'repeated_key') AS violation,
    count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line
FROM daily_changes GROUP BY batch_id, id HAVING id IS NULL OR n_lines > 1"""
