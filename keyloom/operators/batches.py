"""Atomic change batches: each succeeds or fails as a whole, like a single database statement.

Whether a batch fails depends only on its own rows. All batches are therefore validated at once, and applying
them sequentially reduces to one comparison of arrival times per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.sql import any_null, call, quote_all
from keyloom.operators.changes import has_overflow
from keyloom.operators.columns import Names, as_names, nan_to_null_sql
from keyloom.operators.skew import lookup_join

APPLIED = "applied"
ARRIVAL_ORDER = ("arrived_at", "batch_id")


def validate_batches(
    changes: DataFrame, key: Names, columns: Sequence[str], target_schema: StructType
) -> DataFrame:
    """Return one row per ``batch_id`` with its ``status``, ``arrived_at`` (earliest ``landed_at``) and ``n_keys``.

    The status is the first failed check among ``null_key``, ``out_of_range`` and ``conflicting_key`` (one key with
    different values in ``columns``), otherwise ``applied``. Duplicate keys with equal values are allowed.
    """
    key = as_names(key)
    key_stats = (
        changes.selectExpr(
            "batch_id",
            "landed_at",
            *quote_all(key),
            f"{has_overflow(changes.schema, target_schema)} AS __overflows",
            f"{call('struct', (nan_to_null_sql(changes, name) for name in columns))} AS __values",
        )
        .groupBy("batch_id", *quote_all(key))
        .agg(
            F.expr("min(landed_at) AS arrived_at"),
            F.expr("bool_or(__overflows) AS overflows"),
            F.expr("min(__values) != max(__values) AS conflicts"),
        )
    )
    status_sql = f"""CASE
        WHEN bool_or({any_null(key)}) THEN 'null_key'
        WHEN bool_or(overflows) THEN 'out_of_range'
        WHEN bool_or(conflicts) THEN 'conflicting_key'
        ELSE '{APPLIED}' END"""
    return key_stats.groupBy("batch_id").agg(
        F.expr(f"{status_sql} AS status"),
        F.expr("min(arrived_at) AS arrived_at"),
        F.expr("count(*) AS n_keys"),
    )


def get_applied_rows(changes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rows of batches that passed validation, each with its batch's ``arrived_at``."""
    return lookup_join(
        changes,
        statuses.filter(f"status = '{APPLIED}'").select(*ARRIVAL_ORDER),
        "batch_id",
    )


def get_rejected_rows(changes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rows of batches that failed validation, each with the failed check as its ``reason``."""
    rejected_batches = statuses.filter(f"status != '{APPLIED}'").selectExpr(
        "batch_id", "status AS reason"
    )
    return lookup_join(changes, rejected_batches, "batch_id")


def build_run_log(
    changes: DataFrame, statuses: DataFrame, target: DataFrame, key: Names
) -> DataFrame:
    """Return each batch's ``status``, distinct line count, and inserted and updated key counts when applied in order.

    A key missing from the target is inserted by the first applied batch that contains it; later batches update it.
    """
    key = as_names(key)
    applied_keys = get_applied_rows(
        changes.select("batch_id", *quote_all(key)), statuses
    )
    insert_counts = (
        applied_keys.groupBy(*quote_all(key))
        .agg(F.min_by("batch_id", F.struct(*ARRIVAL_ORDER)).alias("batch_id"))
        .join(target.select(*quote_all(key)), list(key), "anti")
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS n_inserted"))
    )
    row_counts = changes.groupBy("batch_id").agg(
        F.expr("count(DISTINCT line_no) AS n_rows")
    )
    return (
        statuses.join(row_counts, "batch_id")
        .join(insert_counts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "status",
            "n_rows",
            "coalesce(n_inserted, 0) AS n_inserted",
            f"IF(status = '{APPLIED}', n_keys - coalesce(n_inserted, 0), 0) AS n_updated",
        )
    )
