"""Land a stream of change rows exactly once, partitioned by batch date.

Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state. Instead, each
micro-batch is deduplicated against the rows already landed for its dates and batch IDs. This also makes
replays after a restart idempotent, even if the micro-batch was partially written.
"""

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.columns import nan_to_null
from keyloom.schemas import Schema, to_struct_type
from keyloom.storage.filesystem import exists, join_path, scan_parquet
from keyloom.streaming.memory import same_batches
from keyloom.streaming.runner import work_off

LINE_KEY = ["batch_id", "line_no"]


def land_by_date(changes_df: DataFrame, path: str, checkpoint_dir: str) -> None:
    """Append all available rows to ``<path>/batch_date=<date>``, deduplicating on ``LINE_KEY``."""

    def process_micro_batch(micro_batch_df: DataFrame, _epoch_id: int) -> None:
        with same_batches(
            _read_landed_line_keys(micro_batch_df, path), micro_batch_df
        ) as landed_df:
            new_rows_df = nan_to_null(
                micro_batch_df.dropDuplicates(LINE_KEY).join(
                    landed_df, LINE_KEY, "anti"
                )
            )
            # Rebalance to split skewed dates across tasks and write a few late rows as one file, not one per task.
            new_rows_df.hint("rebalance", "batch_date").write.partitionBy(
                "batch_date"
            ).parquet(path, "append")

    work_off(changes_df, checkpoint_dir, process_micro_batch)


def read_landed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read all landed rows, deriving ``batch_date`` from the partition directories."""
    return scan_parquet(spark, [path] if exists(spark, path) else [], schema).to(
        to_struct_type(schema)
    )


def _read_landed_line_keys(micro_batch_df: DataFrame, path: str) -> DataFrame:
    spark = micro_batch_df.sparkSession
    date_rows = (
        micro_batch_df.select("batch_date").distinct().collect()
        if exists(spark, path)
        else []
    )
    partition_dirs = (
        join_path(path, f"batch_date={row.batch_date}") for row in date_rows
    )
    return scan_parquet(
        spark,
        [d for d in partition_dirs if exists(spark, d)],
        micro_batch_df.select(LINE_KEY).schema,
    )
