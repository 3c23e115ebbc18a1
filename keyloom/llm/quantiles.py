"""Histogram-based quantiles over all rows. Unlike a sketch, the result does not depend on partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bin width: absolute near zero, relative far from it. The full range of doubles spans 1.4 million bins.
RESOLUTION = 1e-3


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles of the non-null values per group, with one column for each named probability.

    A quantile that falls between two rows is their midpoint. It is null if there are no values.
    """
    bins = df.filter(F.col(value_col).isNotNull()).groupBy(
        *group_by, F.floor(F.asinh(value_col) / RESOLUTION).alias("bin")
    )
    histogram = bins.agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("most"),
    )
    window = Window.partitionBy(*group_by)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("n").over(window.orderBy("bin")),
            "total": F.sum("n").over(window),
        }
    )

    def compute_quantile(probability: float):
        rank = F.round(F.col("total") * probability)
        lower = F.max(F.when(F.col("so_far") - F.col("n") < rank, F.col("most")))
        upper = F.min(F.when(F.col("so_far") > rank, F.col("least")))
        return F.coalesce((lower + upper) / 2, lower, upper)

    return cumulative.groupBy(*group_by).agg(
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
