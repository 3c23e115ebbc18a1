"""Reports for planning and validating loads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keyloom.functions.numeric import all_zero
from keyloom.operators import sketches
from keyloom.operators.changes import build_cast_report
from keyloom.queries import sql_parts as sql
from keyloom.queries.inputs import read_table
from keyloom.schemas import KEY, MEASURES, ROW_INDEX
from keyloom.sources.uploads import upload_calendar


def zeroed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live rows written by all-zero batches. Only bulk loads set ``row_index``, so null marks an insert."""
    zeroed = read_table(spark, sf_dir, "keyed_numbers").filter(all_zero(MEASURES))
    return zeroed.selectExpr(
        KEY, ROW_INDEX, f"IF({ROW_INDEX} IS NULL, 'inserted', 'replaced') AS origin"
    )


ZEROED_ROWS_SQL = f"""
SELECT id, row_index, IF(row_index IS NULL, 'inserted', 'replaced') AS origin
FROM keyed_numbers WHERE {sql.each("{m} = 0", joiner=" AND ")}"""


def measure_cast_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the change feed values that an integer cast would round or reject, per measure."""
    return build_cast_report(read_table(spark, sf_dir, "daily_changes"), MEASURES)


_CAST_COUNTS_TEMPLATE = f"""
SELECT '{{m}}' AS measure, count(*) - count({{m}}) AS n_missing, count(*) FILTER (beyond) AS n_out_of_range,
    count(*) FILTER (NOT beyond AND {{m}} = floor({{m}})) AS n_whole,
    count(*) FILTER (NOT beyond AND {{m}} != floor({{m}})) AS n_rounded
FROM (SELECT {{m}}, {sql.exceeds_bigint_range(["{m}"])} AS beyond FROM changes)"""

MEASURE_CAST_REPORT_SQL = (
    f"WITH {sql.CHANGES_CTE} {sql.each(_CAST_COUNTS_TEMPLATE, joiner=' UNION ALL ')}"
)


def batch_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize uploads by date to show where missing, late or re-uploaded files require a backfill."""
    return upload_calendar(read_table(spark, sf_dir, "daily_files"))


BATCH_CALENDAR_SQL = """
SELECT batch_date, count(file_id) AS n_uploads, count(DISTINCT file_name) AS n_names,
    count(*) FILTER (landed_at::DATE > batch_date) AS n_late,
    count(DISTINCT file_name) FILTER (n_texts > 1) AS n_rewritten, max(landed_at) AS last_landed_at
FROM (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM daily_files)
LEFT JOIN (SELECT *, count(DISTINCT file_text) OVER (PARTITION BY batch_date, file_name) AS n_texts FROM daily_files)
    USING (batch_date)
GROUP BY batch_date"""


def approx_key_boundaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the key boundaries that split each of the three large tables into 16 roughly equal ranges."""
    boundary_dfs = (
        sketches.estimate_key_boundaries(
            read_table(spark, sf_dir, name), KEY, ranges=16
        ).selectExpr(
            f"'{name}' AS table_name", "boundary_no", "boundary AS boundary_id"
        )
        for name in ("left_numbers", "right_numbers", "daily_changes")
    )
    return reduce(DataFrame.union, boundary_dfs)


def approx_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts of the change feed."""
    by_day = sketches.estimate_distinct_keys_by_day(
        read_table(spark, sf_dir, "daily_changes"), KEY, "batch_date"
    )
    return by_day.toDF("batch_date", "n_rows", "approx_ids", "approx_ids_so_far")


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys that account for roughly 1% or more of the changes."""
    return sketches.hot_keys(
        read_table(spark, sf_dir, "daily_changes"), KEY, share=0.01
    )
