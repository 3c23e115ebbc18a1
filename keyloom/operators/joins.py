"""Inner joins for large tables, with diagnostics for unmatched keys and join fan-out."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import SchemaError
from keyloom.functions.sql import all_of, any_null, call, quote, quote_all
from keyloom.inspection import fits_broadcast, task_count
from keyloom.operators.columns import (
    Names,
    as_names,
    require_columns,
    require_unique_names,
)
from keyloom.operators.keys import key_violation_sql
from keyloom.operators.skew import SALT_COLUMN, salt_hot_keys


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    right_on: Names | None = None,
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    nulls_match: bool = True,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Inner-join on equal keys, naming the output columns like a pandas merge.

    Left columns come first. A join key with the same name on both sides appears once, differently named keys
    are both kept, and other overlapping names get ``suffixes``. Duplicate keys fan out. Key comparison is
    null-safe unless ``nulls_match`` is False. When neither table can be broadcast, ``split_hot_keys`` salts
    hot keys to spread them across tasks, at the cost of one extra scan of the key columns.
    """
    left_key = as_names(on)
    right_key = as_names(on if right_on is None else right_on)
    if not left_key or len(left_key) != len(right_key):
        raise SchemaError(f"the keys {left_key} and {right_key} do not pair up")
    require_columns(left.columns, left_key, "the left table")
    require_columns(right.columns, right_key, "the right table")

    key_pairs = list(zip(left_key, right_key))
    right_names = [name for name in right.columns if (name, name) not in key_pairs]
    overlapping = set(left.columns) & set(right_names)
    output_names = {
        f"{side}.{quote(name)}": name + suffix if name in overlapping else name
        for side, names, suffix in zip("lr", (left.columns, right_names), suffixes)
        for name in names
    }
    require_unique_names(list(output_names.values()))

    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"l.{quote(left_col)} {equality_op} r.{quote(right_col)}"
        for left_col, right_col in key_pairs
    ]
    if split_hot_keys and not (fits_broadcast(right) or fits_broadcast(left)):
        left, right = salt_hot_keys(left, right, left_key, right_key)
        if SALT_COLUMN in left.columns:
            conditions.append(f"l.{SALT_COLUMN} = r.{SALT_COLUMN}")
    joined = left.alias("l").join(right.alias("r"), F.expr(all_of(conditions)))
    return joined.selectExpr(
        *(f"{source} AS {quote(name)}" for source, name in output_names.items())
    )


def join_in_key_order(left: DataFrame, right: DataFrame, key: Names) -> DataFrame:
    """Inner-join two tables with unique keys and disjoint non-key columns, returning rows sorted by key."""
    key = as_names(key)
    require_unique_names(
        [
            *key,
            *(
                name
                for side in (left, right)
                for name in side.columns
                if name not in key
            ),
        ]
    )
    merged = merge_in_key_order({"__left": left, "__right": right}, key)
    matched = merged.where("__left IS NOT NULL AND __right IS NOT NULL")
    return matched.select(*quote_all(key), "__left.*", "__right.*")


def merge_in_key_order(
    tables: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Full-outer-join tables with unique keys, returning rows sorted by key.

    Each table's non-key columns become a struct, which is null where that table has no match.
    A join followed by a sort would shuffle every row twice, so the tables are unioned, range-partitioned
    once and aggregated by key within each partition.
    """
    key_columns = quote_all(key)
    struct_dfs = (
        df.selectExpr(
            *key_columns,
            f"{call('struct', quote_all(df.drop(*key).columns))} AS {name}",
        )
        for name, df in tables.items()
    )
    unioned = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return (
        unioned.repartitionByRange(task_count(unioned), *key_columns)
        .groupBy(*key_columns)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in tables))
        .sortWithinPartitions(*key_columns)
    )


def find_invalid_join_keys(left: DataFrame, right: DataFrame, key: Names) -> DataFrame:
    """Return keys that are null or duplicated on either side, with the ``violation`` and joined ``n_rows``.

    Row counts are computed without running the join, so a key that is hot on both sides adds no extra cost.
    """
    key = as_names(key)
    violation = key_violation_sql(key, "greatest(n_left, n_right)")
    counts = _count_keys_per_side(left, right, key).selectExpr(
        *quote_all(key), f"{violation} AS violation", "n_joined AS n_rows"
    )
    return counts.where("violation IS NOT NULL")


def reconcile_join(left: DataFrame, right: DataFrame, key: Names) -> DataFrame:
    """Return keys that do not join one-to-one, with their row counts and a ``problem`` column."""
    key = as_names(key)
    problem = f"""CASE
        WHEN {any_null(key)} THEN 'null_key'
        WHEN n_right = 0 THEN 'left_only'
        WHEN n_left = 0 THEN 'right_only'
        WHEN n_joined > 1 THEN 'multiplied' END"""
    return (
        _count_keys_per_side(left, right, key)
        .selectExpr("*", f"{problem} AS problem")
        .where("problem IS NOT NULL")
    )


def _count_keys_per_side(
    left: DataFrame, right: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Compute ``n_left``, ``n_right`` and their product ``n_joined`` per key, in one pre-aggregated shuffle."""
    key_columns = quote_all(key)
    return (
        left.selectExpr(*key_columns, "true AS is_left")
        .union(right.selectExpr(*key_columns, "false AS is_left"))
        .groupBy(*key_columns)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
        .selectExpr("*", "n_left * n_right AS n_joined")
    )
