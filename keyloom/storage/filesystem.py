"""Helpers for paths and small metadata files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import WriteConflictError
from keyloom.schemas import Schema
from keyloom.session import get_java_class

_URI_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


def join_path(root: str, *parts: str) -> str:
    """Join path segments onto a root path or URI, skipping empty segments."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts if part)])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a normalized, fully qualified path that does not depend on the working directory."""
    if _URI_SCHEME_PATTERN.match(path):
        return path.replace(":///", ":/", 1)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema, **options
) -> DataFrame:
    """Read Parquet files or directories. With no paths, return an empty DataFrame that the optimizer can prune."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, **options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically. If it already exists, leave it unchanged and return ``False``."""
    staging_path = join_path(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    write_bytes(spark, staging_path, text.encode())
    fs, target = resolve_hadoop_path(spark, path)
    return not fs.exists(target) and fs.rename(
        resolve_hadoop_path(spark, staging_path)[1], target
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path that replaces the existing ``path`` if the ``with`` block succeeds.

    The original is backed up as ``.<name>.superseded-<id>``. Spark readers ignore it, and it must be deleted manually.
    """
    parent_dir, _, name = qualify_path(spark, path).rstrip("/").rpartition("/")
    run_id = uuid.uuid4().hex
    staging_path, backup_path = (
        f"{parent_dir}/.{name}.{state}-{run_id}" for state in ("draft", "superseded")
    )
    fs, target = resolve_hadoop_path(spark, path)
    staging = resolve_hadoop_path(spark, staging_path)[1]
    backup = resolve_hadoop_path(spark, backup_path)[1]
    try:
        yield staging_path
    except BaseException:
        fs.delete(staging, True)
        raise
    if not (fs.rename(target, backup) and fs.rename(staging, target)):
        raise WriteConflictError(
            f"could not put {staging_path} in place of {path}, which may now be {backup_path}"
        )
