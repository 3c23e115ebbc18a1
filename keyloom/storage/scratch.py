"""Scratch space on shared cluster storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.storage.filesystem import join_path, resolve_hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise KeyloomError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage. It is deleted when the application exits."""
    scratch_dir = join_path(get_shared_folder(spark), f"keyloom-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also preserves column
    pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch files when the ``with`` block exits."""
    scratch_dir = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, scratch_dir)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _write_and_read_back(rows: DataFrame, scratch_dir: str) -> DataFrame:
    path = join_path(scratch_dir, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
