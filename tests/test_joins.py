"""Tests for join results, output column names and handling of skewed keys."""

import uuid

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyloom.errors import SchemaError
from keyloom.operators.joins import inner_join, join_in_key_order
from keyloom.operators.skew import lookup_join
from keyloom.session import settings
from keyloom.storage import colocated
from keyloom.storage.colocated import read_colocated, store_colocated
from tests.support import (
    LARGE_TABLE_SETTINGS,
    FEW_EXAMPLES,
    assert_rows_equal,
    make_df,
    partition_sizes,
    get_query_plan,
)

SMALL_TABLES = st.lists(st.tuples(*[st.none() | st.integers(0, 2)] * 3), max_size=12)


def make_skewed_df(spark, hot_key="7", n_rows=60_000):
    """Create a skewed DataFrame in which half of the rows are duplicates of one hot-key row."""
    return spark.range(n_rows, numPartitions=8).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k", "id % 2 * id AS v"
    )


@FEW_EXAMPLES
@given(
    SMALL_TABLES,
    SMALL_TABLES,
    st.sampled_from([("k", "k"), ("a", "b"), (["k", "a"], ["k", "b"]), ("k", "v")]),
)
def test_inner_join_matches_pandas(spark, left, right, keys):
    expected = pd.DataFrame(left, columns=["a", "k", "v"], dtype=float).merge(
        pd.DataFrame(right, columns=["k", "v", "b"], dtype=float),
        left_on=keys[0],
        right_on=keys[1],
    )
    joined_df = inner_join(
        make_df(spark, "a int, k int, v int", left),
        make_df(spark, "k int, v int, b int", right),
        *keys,
    )
    assert joined_df.columns == list(expected.columns)
    assert_rows_equal(
        joined_df,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


def test_null_safe_matching_can_be_disabled(spark):
    df = make_df(spark, "k int", [(None,), (0,)])
    assert_rows_equal(inner_join(df, df, "k"), [(None,), (0,)])
    assert_rows_equal(inner_join(df, df, "k", nulls_match=False), [(0,)])


@pytest.mark.parametrize("keys", [("absent",), (["k", "v"], "k"), ("k",)])
def test_invalid_join_keys_and_suffix_collisions_raise_schema_error(spark, keys):
    with pytest.raises(SchemaError):
        inner_join(
            make_df(spark, "k int, v int, v_x int"),
            make_df(spark, "k int, v int"),
            *keys,
        )


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("hot_side", [0, 1])
def test_salting_spreads_hot_key_across_partitions(spark, hot, hot_side):
    uniform_df = spark.range(30_000).selectExpr("int(nullif(id, 0)) AS k", "-id AS w")
    sides = (
        (uniform_df, make_skewed_df(spark, hot))
        if hot_side
        else (make_skewed_df(spark, hot), uniform_df)
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        unsalted_df = inner_join(*sides, "k", split_hot_keys=False)
        salted_df = inner_join(*sides, "k")
        assert_rows_equal(salted_df, unsalted_df)
        assert (
            max(partition_sizes(unsalted_df))
            > 30_000
            > 2 * max(partition_sizes(salted_df))
        )


def test_hot_key_is_redistributed_when_input_is_partitioned_by_key(spark):
    partitioned_df = (
        spark.range(60_000)
        .selectExpr("IF(id % 2 = 0, 7, id) AS k", "id AS v")
        .repartition(8, "k")
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            max(
                partition_sizes(
                    inner_join(partitioned_df, spark.range(30_000).toDF("k"), "k")
                )
            )
            < 15_000
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 100])
def test_salted_lookup_matches_unsalted_join(spark, how, first_key):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(first_key, 1000).selectExpr("id AS k", "-id AS w")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_rows_equal(
            lookup_join(skewed_df, lookup_df, "k", how),
            skewed_df.join(lookup_df, "k", how),
        )


def test_join_in_key_order_shuffles_once(spark):
    left_df = spark.range(900).selectExpr("900 - id AS k", "nullif(id, 5) AS v")
    right_df = spark.range(100, 1000).selectExpr("id AS k", "string(id) AS w")
    joined_df = join_in_key_order(left_df, right_df, "k")
    assert get_query_plan(joined_df).count("Exchange") == 1
    assert joined_df.collect() == left_df.join(right_df, "k").orderBy("k").collect()


def colocate(warehouse, df):
    name = f"table_{uuid.uuid4().hex}"
    store_colocated(df, name, warehouse.path(name), "k", buckets=4)
    return read_colocated(warehouse.spark, name)


def test_colocated_tables_join_without_any_exchange(spark, warehouse):
    dfs = [spark.range(n, 99).selectExpr("id AS k", f"id AS v{n}") for n in range(3)]
    first, second, third = (colocate(warehouse, df) for df in dfs)
    joined_df = first.join(second).join(third).rows()
    assert "Exchange" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, [(k,) * 4 for k in range(2, 99)])


def test_hot_keys_are_excluded_from_buckets_but_still_join(spark, warehouse):
    uniform_df = spark.range(500).selectExpr("nullif(id, 1) AS k")
    dfs = [
        make_skewed_df(spark, "7"),
        make_skewed_df(spark, "9").toDF("k", "w"),
        uniform_df,
    ]
    with settings(spark, LARGE_TABLE_SETTINGS):
        first, second, third = (colocate(warehouse, df) for df in dfs)
        assert (first.hot_keys, second.hot_keys, third.hot_keys) == ({7}, {9}, set())
        assert first.bucketed.where("k = 7").isEmpty()
        assert_rows_equal(
            first.join(second).join(third).rows(),
            dfs[0].join(dfs[1], "k").join(dfs[2], "k"),
        )


def test_hot_key_threshold_depends_on_bucket_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(colocated, "HOT_ROWS", 1)
    df = spark.range(1000).selectExpr("IF(id < 50, 0, id) AS k")
    for n_buckets, expected_hot_keys in ((2, set()), (20, {0})):
        name = f"table_{uuid.uuid4().hex}"
        with settings(spark, LARGE_TABLE_SETTINGS):
            assert (
                store_colocated(df, name, warehouse.path(name), "k", n_buckets).hot_keys
                == expected_hot_keys
            )
