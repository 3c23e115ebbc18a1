"""Mitigate join skew by salting hot keys across tasks.

Adaptive query execution (AQE) splits skewed join partitions only when both inputs come directly from a shuffle
and the join's output partitioning is not reused. Salting has no such restrictions, so the most frequent keys
are salted here and AQE handles any remaining skew.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from keyloom.functions.sql import call, is_in, quote, quote_all
from keyloom.inspection import fits_broadcast, deterministic_row_salt
from keyloom.operators.columns import Names, as_names
from keyloom.operators.sketches import hot_keys
from keyloom.session import get_parallelism

SALT_COLUMN = "__salt"

# A key is salted if it meets both the row fraction and row count thresholds. The fraction caps how many qualify.
HOT_KEY_FRACTION = 0.002
HOT_ROWS = 10_000
# Salted keys are hash-partitioned, so too few buckets would be distributed unevenly across tasks.
_MIN_SALT_BUCKETS = 256


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
    right_is_unique: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys for an equi-join. If the returned tables have ``SALT_COLUMN``, include it in the join key.

    A hot key's rows are distributed across salt buckets and the other side's matching rows are replicated
    to every bucket, so each pair of rows still matches exactly once.
    """
    key_types = (
        left.select(*quote_all(left_key))
        .union(right.select(*quote_all(right_key)))
        .dtypes
    )
    left_hash = _key_hash_sql(left_key, key_types)
    right_hash = _key_hash_sql(right_key, key_types)
    left_hot = _find_hot_key_hashes(left, left_hash)
    right_hot = {} if right_is_unique else _find_hot_key_hashes(right, right_hash)
    if not left_hot and not right_hot:
        return left, right
    split_left = {
        key_hash
        for key_hash, n_rows in left_hot.items()
        if n_rows >= right_hot.get(key_hash, 0)
    }
    split_right = right_hot.keys() - split_left
    return (
        _with_salt(left, left_hash, split=split_left, copied=split_right),
        _with_salt(right, right_hash, split=split_right, copied=split_left),
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Names, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with unique keys: ``inner``, ``left``, ``semi`` or ``anti``."""
    key = as_names(key)
    if not fits_broadcast(lookup_df):
        df, lookup_df = salt_hot_keys(df, lookup_df, key, key, right_is_unique=True)
    if SALT_COLUMN not in df.columns:
        return df.join(lookup_df, list(key), how)
    return df.join(lookup_df, [*key, SALT_COLUMN], how).drop(SALT_COLUMN)


def _key_hash_sql(key: Sequence[str], key_types: Sequence[tuple[str, str]]) -> str:
    """Return SQL for a bigint key hash that is consistent across both sides. Collisions only cause extra salting."""
    return call(
        "xxhash64",
        (f"CAST({quote(name)} AS {dtype})" for name, (_, dtype) in zip(key, key_types)),
    )


def _find_hot_key_hashes(df: DataFrame, key_hash: str) -> dict[int, int]:
    candidates = hot_keys(
        df.selectExpr(f"{key_hash} AS key_hash"), "key_hash", HOT_KEY_FRACTION
    )
    return {
        row.key_hash: row.approx_rows
        for row in candidates.filter(f"approx_rows >= {HOT_ROWS}").collect()
    }


def _with_salt(
    df: DataFrame, key_hash: str, split: Collection[int], copied: Collection[int]
) -> DataFrame:
    n_buckets = max(get_parallelism(df.sparkSession), _MIN_SALT_BUCKETS)
    hash_columns = quote_all(
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    salt_sql = f"pmod({call('hash', [deterministic_row_salt(df), *hash_columns])}, {n_buckets})"
    salt_array_sql = f"""CASE
        WHEN {is_in(key_hash, sorted(split))} THEN array({salt_sql})
        WHEN {is_in(key_hash, sorted(copied))} THEN sequence(0, {n_buckets - 1})
        ELSE array(0) END"""
    return df.withColumn(SALT_COLUMN, F.expr(salt_array_sql)).withColumn(
        SALT_COLUMN, F.explode(SALT_COLUMN)
    )
