"""Materialize intermediate tables for the text operators in the cluster's shared folder."""

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.session import settings
from keyloom.storage.filesystem import join_path, qualify_path
from keyloom.storage.scratch import materialize, create_scratch_folder

_LOW_DISK_USAGE_CONF = {
    # Shuffle files are no longer needed once a step's result is materialized, but by default Spark keeps them until
    # JVM garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# A broadcast of this many bigints takes about 64 MB.
MAX_BROADCAST_IDS = 2_000_000


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage, clean up its shuffle files, and read it back."""
    with settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize like ``store`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = store(
        df.observe(observation, F.count_if(F.expr(condition)).alias("n"))
    )
    return materialized, observation.get["n"]


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize like ``store``, bucketing by ``key`` so that later joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this works best when tasks hold few keys.
    """
    spark = df.sparkSession
    table_name = f"keyloom_{uuid.uuid4().hex}"
    path = qualify_path(spark, join_path(create_scratch_folder(spark), "rows"))
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame has already resolved the bucketing metadata, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the documents whose ``doc_id`` is (``semi``) or is not (``anti``) in ``ids``.

    ``ids`` is read twice, so it should be materialized. It is broadcast if it has at most ``MAX_BROADCAST_IDS`` rows;
    otherwise a shuffle join is used.
    """
    ids = ids.select("doc_id")
    joined = documents.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.distinct(),
        "doc_id",
        how,
    )
    return joined.to(documents.schema)
