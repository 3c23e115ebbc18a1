"""Queries for column selection and row ordering."""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import columns, ordering
from keyloom.plans.cluster import RANGE_NO, write_key_ranges
from keyloom.queries import sql_parts as sql
from keyloom.queries.inputs import SEED, read_table
from keyloom.schemas import KEY, ROW_LABEL, LEFT_MEASURES, RIGHT_MEASURES
from keyloom.storage.warehouse import Warehouse


def keep_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select four columns of the live table, in schema order rather than the requested order."""
    return columns.keep_columns(
        read_table(spark, sf_dir, "keyed_numbers"), ["q", "b", KEY, "z"]
    )


KEEP_COLUMNS_SQL = "SELECT id, b, z, q FROM keyed_numbers"


def name_and_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the right extract's columns by position to match the left extract, and copy the key to the row label."""
    renamed = columns.rename_all(
        read_table(spark, sf_dir, "right_numbers"), (ROW_LABEL, KEY, *LEFT_MEASURES)
    )
    return columns.copy_column(renamed, KEY, to=ROW_LABEL)


NAME_AND_ASSIGN_SQL = f"""
SELECT id AS row_label, id, {", ".join(f"{old} AS {new}" for old, new in zip(RIGHT_MEASURES, LEFT_MEASURES))}
FROM right_numbers"""


def dense_row_number(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the changes in arrival order."""
    arrival_order = ("landed_at", "batch_id", "line_no")
    changes = read_table(spark, sf_dir, "daily_changes").select(*arrival_order, KEY)
    return ordering.number_rows(changes, arrival_order, name="row_no")


DENSE_ROW_NUMBER_SQL = """
SELECT row_number() OVER (ORDER BY landed_at, batch_id, line_no) - 1 AS row_no, landed_at, batch_id, line_no, id
FROM daily_changes"""


def sort_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the changes in mixed directions on columns with many ties, and add each row's position."""
    ascending = {"a": False, "b": True, KEY: False, "batch_id": True, "line_no": True}
    changes = columns.nan_to_null(read_table(spark, sf_dir, "daily_changes"))
    return ordering.number_rows(changes, list(ascending), list(ascending.values()))


SORT_ROWS_SQL = f"""WITH {sql.CHANGES_CTE}
SELECT row_number() OVER (ORDER BY a DESC NULLS LAST, b NULLS LAST, id DESC NULLS LAST, batch_id, line_no) - 1
    AS position, *
FROM changes"""


def range_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the changes as at most 16 sorted key ranges and return each row's range and position within it."""
    path = Warehouse.temporary(spark).path("ranges")
    clustered = write_key_ranges(
        read_table(spark, sf_dir, "daily_changes"), path, KEY, ranges=16
    )
    return ordering.with_stored_position(clustered).select(
        RANGE_NO, "position", KEY, "batch_id", "line_no"
    )


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 1,000 rows of the left extract with the largest keys, breaking ties by lowest row label."""
    return ordering.top_k(
        read_table(spark, sf_dir, "left_numbers"), 1000, by=KEY, ties=ROW_LABEL
    )


TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY id DESC, row_label) - 1 AS position, *
FROM left_numbers WHERE id IS NOT NULL QUALIFY position < 1000"""


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of the right extract."""
    return ordering.preview(read_table(spark, sf_dir, "right_numbers"), by=ROW_LABEL)


PREVIEW_SQL = "SELECT * FROM right_numbers ORDER BY row_label LIMIT 5"


def shuffle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live table in a seeded random order, with each row's new position."""
    return ordering.shuffle_rows(read_table(spark, sf_dir, "keyed_numbers"), SEED, KEY)
