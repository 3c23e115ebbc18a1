"""Inspect a DataFrame's query plan to choose an execution strategy without triggering a Spark job."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import get_parallelism

_MIN_BYTES_PER_TASK = 16 * 1024**2
# Spark reports Long.MaxValue for sources of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

# Sources with a deterministic row order.
_ORDERED_SOURCE = re.compile(r"FileScan |Range \(")
# Plan nodes whose output row order may change when a task is retried.
_UNORDERED_PLAN_NODE = re.compile(
    r"\bExchange|JDBCRelation|ExistingRDD|InMemoryTableScan"
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of all sources. A source of unknown size is assumed to fill every shuffle partition."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    fallback_size = get_parallelism(rows.sparkSession) * _MIN_BYTES_PER_TASK
    return sum(size if size < _UNKNOWN_SIZE else fallback_size for size in sizes)


def task_count(rows: DataFrame) -> int:
    """Return the target number of tasks: at least one per core and at least one per input split.

    Adaptive query execution sizes partitions by compressed bytes, so it could put arbitrarily many near-identical
    rows in one task.
    """
    spark = rows.sparkSession
    tasks_by_size = min(
        estimate_input_bytes(rows) // _MIN_BYTES_PER_TASK, get_parallelism(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size, split_count(rows))


def split_count(rows: DataFrame) -> int:
    """Estimate the number of full-size input splits needed for the DataFrame's sources; at least one."""
    return max(
        math.ceil(estimate_input_bytes(rows) / max_partition_bytes(rows.sparkSession)),
        1,
    )


def max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the maximum number of bytes a task reads from a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def deterministic_row_salt(rows: DataFrame) -> str:
    """Return a SQL salt expression that distributes even identical rows and is stable across task retries.

    File scans have a deterministic row order, so the row position can be used. After a shuffle, only the partition
    ID is deterministic. A random salt would drop or duplicate rows when an executor is lost.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    has_stable_order = _ORDERED_SOURCE.search(plan) and not _UNORDERED_PLAN_NODE.search(
        plan
    )
    return (
        "monotonically_increasing_id()" if has_stable_order else "spark_partition_id()"
    )
