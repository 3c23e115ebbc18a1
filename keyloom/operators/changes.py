"""Prepare a change feed for upsert: reject invalid records and deduplicate to the latest record per key."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions import numeric
from keyloom.functions.sql import any_null, any_of, call, literals, quote, quote_all
from keyloom.operators.columns import (
    Names,
    as_names,
    nan_to_null,
    require_columns,
    nan_to_null_sql,
)


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def has_overflow(change_schema: StructType, target_schema: StructType) -> str:
    """Return a SQL predicate that is true when a floating-point value overflows its integer target column."""
    float_columns = {
        field.name for field in change_schema if numeric.is_floating(field.dataType)
    }
    columns_by_width = defaultdict(list)
    for field in target_schema:
        if field.name in float_columns and field.dataType in numeric.INTEGER_BITS:
            columns_by_width[numeric.INTEGER_BITS[field.dataType]].append(
                quote(field.name)
            )
    return any_of(
        numeric.any_out_of_range(columns, bits)
        for bits, columns in columns_by_width.items()
    )


def validate_changes(
    changes: DataFrame, key: Names, schema: StructType, required: Names = ()
) -> ValidationResult:
    """Split changes into accepted and rejected rows based on the target's key and schema.

    The rejection reason is ``null_key``, ``missing_value`` (a ``required`` column is null) or ``out_of_range``.
    """
    require_columns(changes.columns, (*as_names(key), *as_names(required)), "the batch")
    reason_sql = f"""CASE
        WHEN {any_null(as_names(key))} THEN 'null_key'
        WHEN {any_null(as_names(required))} THEN 'missing_value'
        WHEN {has_overflow(changes.schema, schema)} THEN 'out_of_range' END"""
    return ValidationResult(
        accepted=changes.filter(f"{reason_sql} IS NULL"),
        rejected=changes.selectExpr("*", f"{reason_sql} AS reason").filter(
            "reason IS NOT NULL"
        ),
    )


def latest_per_key(changes: DataFrame, key: Names, order: Names) -> DataFrame:
    """Return the latest row per key, ranked by the ``order`` columns. Null and NaN rank lowest.

    Partial aggregation keeps one row per key per task before the shuffle, so hot keys do not cause skew.
    """
    key = as_names(key)
    row_struct = call(
        "struct", quote_all(name for name in changes.columns if name not in key)
    )
    order_struct = call(
        "struct", (nan_to_null_sql(changes, name) for name in as_names(order))
    )
    latest = changes.groupBy(*quote_all(key)).agg(
        F.expr(f"max_by({row_struct}, {order_struct}) AS __winner")
    )
    return latest.select(*quote_all(key), "__winner.*")


def compact_changes(
    changes: DataFrame, key: Names, order: Names, id_columns: Names
) -> DataFrame:
    """Return the latest change per key, with the key's count of distinct ``id_columns`` values as ``n_changes``."""
    key = as_names(key)
    counts = changes.groupBy(*quote_all(key)).agg(
        F.count_distinct(*quote_all(as_names(id_columns))).alias("n_changes")
    )
    return nan_to_null(latest_per_key(changes, key, order)).join(counts, list(key))


def build_cast_report(changes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count each floating-point column's values by bigint cast outcome: missing, out of range, whole or rounded."""
    metrics = ("n_missing", "n_out_of_range", "n_whole", "n_rounded")
    outcome_sql = f"""CASE
        WHEN value IS NULL OR isnan(value) THEN 0
        WHEN {numeric.out_of_range("value")} THEN 1
        WHEN value = rint(value) THEN 2
        ELSE 3 END"""
    classified = changes.selectExpr(
        f"posexplode({call('array', quote_all(measures))}) AS (measure_no, value)"
    ).selectExpr("measure_no", f"{outcome_sql} AS kind_no")
    # Add an uncounted placeholder row per measure so every measure is reported even when the input is empty.
    placeholders = changes.sparkSession.range(
        len(measures), numPartitions=1
    ).selectExpr("int(id)", "-1")
    return (
        classified.union(placeholders)
        .groupBy("measure_no")
        .agg(
            *(
                F.expr(f"count_if(kind_no = {index}) AS {metric}")
                for index, metric in enumerate(metrics)
            )
        )
        .selectExpr(f"array({literals(measures)})[measure_no] AS measure", *metrics)
    )
