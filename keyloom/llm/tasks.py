"""Helpers for running vectorized Python over whole texts inside Spark tasks, in size-limited chunks."""

import ctypes
import functools
import io
import math
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import keyloom
from keyloom.inspection import estimate_input_bytes
from keyloom.schemas import Schema
from keyloom.storage.filesystem import join_path, qualify_path, write_bytes
from keyloom.storage.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# A chunk's intermediate arrays are tens of times the size of its text, and should roughly fit in the CPU cache.
CHUNK_BYTES = 512 * 1024
# Spark holds several off-heap copies of a batch, and by default lets it grow to 64 MB.
BATCH_BYTES = 8 * 1024**2
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 256 * 1024
# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def sanitize_text(column_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column, producing one result per row. Only the text leaves the JVM.

    ``func`` receives whole texts, in chunks of about ``chunk_bytes``.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
        )

    return map_values(spark, apply_in_chunks, result_type, sanitize_text())


def map_values(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, producing one result per value."""
    prepare_workers(spark)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        release_memory()

    # Mark as nondeterministic, or the optimizer inlines the UDF into every filter on its result and it runs twice.
    return F.arrow_udf(process_partition, result_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = temp_column_name()
    temp_df = df.withColumn(temp_col, struct_col)
    return temp_df.withColumns(
        {
            name: temp_df[temp_col][name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices that each hold less than ``chunk_bytes`` of text, excluding their last row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    return chunks_by_size(sizes, chunk_bytes)


def chunks_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding the last element, sum to less than ``limit``."""
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(sizes)])


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, so that it still uses the available cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(df)
    if (
        not _MIN_BYTES_PER_TASK < n_bytes < n_cores * _MIN_SPLIT_BYTES
        or len(df.inputFiles()) >= n_cores
    ):
        return df
    return df.repartition(min(n_cores, math.ceil(n_bytes / _MIN_BYTES_PER_TASK)))


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on executors, and cap the Arrow batch size unless it is already configured."""
    _ship_package_once(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


@functools.cache
def _ship_package_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(keyloom.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(
        spark,
        join_path(create_scratch_folder(spark), f"keyloom-{uuid.uuid4().hex}.zip"),
    )
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
