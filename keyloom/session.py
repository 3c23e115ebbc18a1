"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Invalid casts and overflows must fail the job instead of silently producing nulls.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    app_name: str = "keyloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master, memory and directories come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when the data size is unknown."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_java_class(spark: SparkSession, name: str):
    """Return a class from the session's JVM, for the Hadoop file system and JDBC APIs that PySpark does not wrap."""
    return getattr(spark._jvm, name)
