"""Single-pass estimates of key distributions. Only fixed-size sketches are shuffled, never the keys."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.sql import call, quote
from keyloom.inspection import task_count

# Approximate limit on the number of sketches merged per task. Each sketch is up to 200 KB.
MERGE_FAN_IN = 500

# A KLL sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
# An HLL sketch of 2^16 registers has a standard error of 0.4%.
_HLL_PRECISION = 16
# The count error of a frequent-items sketch is at most 3.5 / (items tracked) of the total row count.
_TRACKED_PER_HOT_KEY = 16


def estimate_key_boundaries(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Estimate the quantiles of an integer key that split its non-null rows into roughly equal-sized ranges.

    Returns ``boundary_no`` (1 to ``ranges - 1``) and ``boundary``, which is always a value present in the data.
    The result is empty if there are no non-null keys. The KLL sketch preserves bigint precision, whereas
    ``percentile_approx`` rounds values to doubles.
    """
    sketch_df = _build_sketch(
        df.filter(f"{quote(key)} IS NOT NULL"),
        build=f"kll_sketch_agg_bigint({quote(key)}, {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    probabilities = call(
        "array", (f"{index / ranges!r}D" for index in range(1, ranges))
    )
    quantiles = f"kll_sketch_get_quantile_bigint(sketch, CAST({probabilities} AS ARRAY<DOUBLE>))"
    return sketch_df.selectExpr(
        f"posexplode(IF(n_rows > 0, {quantiles}, NULL))"
    ).selectExpr("pos + 1 AS boundary_no", "col AS boundary")


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Return the frequent non-null values of a key, with their estimated row count in ``approx_rows``.

    Keys accounting for at least ``share`` of the non-null rows are always included, and keys below half
    that threshold never are, so the result has at most ``2 / share`` rows.
    """
    max_items_tracked = math.ceil(_TRACKED_PER_HOT_KEY / share)
    sketch_df = _build_sketch(
        df.filter(f"{quote(key)} IS NOT NULL"),
        build=f"approx_top_k_accumulate({quote(key)}, {max_items_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    return (
        sketch_df.selectExpr(
            "n_rows", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
        )
        .filter(f"count >= {0.75 * share!r}D * n_rows")
        .selectExpr(f"item AS {quote(key)}", "count AS approx_rows")
    )


def estimate_distinct_keys_by_day(
    df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the exact ``n_rows`` per day, with approximate daily and cumulative distinct key counts."""
    daily = df.groupBy(quote(date_column)).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(quote(key), _HLL_PRECISION).alias("sketch"),
    )
    # An unpartitioned window is safe here: it processes one sketch per day, regardless of input size.
    window = Window.orderBy(quote(date_column)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        quote(date_column),
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "approx_keys_so_far"
        ),
    )


def _build_sketch(df: DataFrame, build: str, merge: str) -> DataFrame:
    """Return one row with ``n_rows`` and ``sketch``, tree-aggregating the per-partition sketches as needed."""
    n_partitions = task_count(df)
    partials = df.withColumn("__part", F.spark_partition_id())
    agg_exprs = "count(*) AS n_rows", f"{build} AS sketch"
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        partials = partials.groupBy(F.expr(f"__part % {n_partitions} AS __part")).agg(
            *map(F.expr, agg_exprs)
        )
        # Add an empty sketch so the next merge can determine the sketch type even when the input is empty.
        partials = partials.union(df.limit(0).selectExpr("0", "count(*)", build))
        agg_exprs = "sum(n_rows) AS n_rows", f"{merge} AS sketch"
    return partials.selectExpr(*agg_exprs)
