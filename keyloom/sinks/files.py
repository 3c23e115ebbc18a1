"""Restore files archived in a table to storage, byte for byte."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from keyloom.inspection import task_count
from keyloom.storage.filesystem import qualify_path


def restore_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` as UTF-8 to its ``path`` under ``root``. Path traversal fails the job.

    Spark's built-in writers choose their own file names and add a trailing newline, so executors write through Arrow
    file systems instead, using credentials from their environment. Task retries are idempotent.
    """
    scheme, _, location = re.sub(
        "^s3[an]:", "s3:", qualify_path(files_df.sparkSession, root)
    ).partition(":")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_dir = pyarrow.fs.FileSystem.from_uri(
            location if scheme == "file" else f"{scheme}:{location}"
        )
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path below {root}")
                fs.create_dir(f"{base_dir}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{base_dir}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer() or b"")
            yield batch.select(["path"])

    df = files_df.selectExpr(
        "path", "CAST(file_text AS BINARY) AS content"
    ).repartition(task_count(files_df), "path")
    df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
