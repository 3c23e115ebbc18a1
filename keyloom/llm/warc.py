"""Write web pages as WARC files (ISO 28500), and read WARC records with their offsets.

Files are either gzipped per record, as in published crawls, or uncompressed. The reader recovers from corruption: an
unparseable byte range becomes a record of its own, so every byte of a file belongs to exactly one record.
"""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.inspection import estimate_input_bytes
from keyloom.llm.tasks import map_batches, map_values
from keyloom.storage.filesystem import qualify_path

INTACT = "intact"
BAD_DIGEST = "bad_digest"
UNREADABLE = "unreadable"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
_INFLATE_CHUNK_BYTES = 16 * 1024
# A record that decompresses to more than a Spark row can hold is treated as corrupt.
_MAX_RECORD_BYTES = 2**30

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "state": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class Record:
    """A WARC record occupying ``length`` stored bytes starting at ``offset``. Header names are lowercased."""

    offset: int
    length: int
    state: str
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes | None = None


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 64 * 1024**2,
) -> None:
    """Write one gzipped ``resource`` record per row of ``page_id``, ``url`` and ``html`` into a new folder.

    Each file holds about ``file_bytes`` of input, and the output is deterministic. A null ``html`` becomes an empty
    block, a null ``url`` becomes ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows are kept.
    """
    n_files = max(math.ceil(estimate_input_bytes(pages) / file_bytes), 1)
    partitioned_df = pages.select("page_id", "url", "html").repartition(
        n_files, "page_id", "url"
    )
    block = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    id_hash = F.md5(F.concat_ws(" ", "page_id", "url"))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, _UUID_GROUPS, "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.length(block).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    )
    header_bytes = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    record = F.concat(header_bytes, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))
    # Spark has no raw binary writer, but its text writer copies bytes as is and commits safely to any file system. It
    # appends a separator to each row, so use the zero byte that every compressed record ends with anyway.
    compressed = map_values(
        pages.sparkSession, _gzip_without_last_byte, "binary", record
    ).cast("string")
    partitioned_df.sortWithinPartitions("page_id", "url", "html").select(
        compressed
    ).write.text(folder, lineSep="\0")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively as ``file`` (relative path) and ``content``. Each file must fit in a task's memory."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    depth = len(
        re.sub(r"^[^/]*(//[^/]*)?", "", qualify_path(spark, folder))
        .rstrip("/")
        .split("/")
    )
    return files.select(
        F.regexp_replace("path", rf"^[^/]*(//[^/]*)?([^/]*/){{{depth}}}", "").alias(
            "file"
        ),
        "content",
    )


def read_records(archive: DataFrame) -> DataFrame:
    """Parse an archive into records with ``file``, ``offset``, ``length``, ``state``, ``headers`` and ``block``."""
    schema = "file string, offset bigint, length bigint, state string, headers map<string, string>, block binary"
    return map_batches(archive.select("file", "content"), _parse_record_batches, schema)


def iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, memoryview]]:
    """Yield each file's name and a zero-copy view of its content. Null content is treated as empty."""
    for batch in batches:
        for name, content in zip(batch["file"].to_pylist(), batch["content"]):
            yield name, memoryview(content.as_buffer() or b"").cast("B")


def iter_records(content: memoryview) -> Iterator[Record]:
    """Yield the records of one file, in order."""
    parsed_end = search_offset = 0
    while start_match := _RECORD_START.search(content, search_offset):
        record = _parse_record_at(content, start_match.start())
        if record is None:
            search_offset = start_match.end()
            continue
        if record.offset > parsed_end:
            yield Record(parsed_end, record.offset - parsed_end, UNREADABLE)
        yield record
        parsed_end = search_offset = record.offset + record.length
    if parsed_end < len(content):
        yield Record(parsed_end, len(content) - parsed_end, UNREADABLE)


def _parse_record_at(content: memoryview, offset: int) -> Record | None:
    is_compressed = content[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC
    uncompressed, stored_length = (
        _inflate(content[offset:]) if is_compressed else (content[offset:], None)
    )
    header = _HEADER.match(uncompressed)
    if header is None:
        return None
    fields = _FIELD.findall(header[1].decode(errors="replace"))
    headers = {
        name.lower(): re.sub(r"\r\n\s+", " ", value).strip(" \t\r")
        for name, value in fields
    }
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return None
    end = header.end() + int(headers["content-length"])
    if (
        uncompressed[end : None if is_compressed else end + len(_BLANK_LINE)]
        != _BLANK_LINE
    ):
        return None
    block = bytes(uncompressed[header.end() : end])
    state = (
        INTACT
        if _digest_matches(headers.get("warc-block-digest", ""), block)
        else BAD_DIGEST
    )
    return Record(
        offset, stored_length or end + len(_BLANK_LINE), state, headers, block
    )


def _inflate(compressed: memoryview) -> tuple[bytes, int]:
    """Decompress the first gzip member and return its content and stored length, or ``(b"", 0)`` if it is corrupt.

    The length includes one trailing empty member, if present.
    """
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    uncompressed = bytearray()
    for start in range(0, len(compressed), _INFLATE_CHUNK_BYTES):
        chunk = compressed[start : start + _INFLATE_CHUNK_BYTES]
        try:
            uncompressed += decompressor.decompress(chunk)
        except zlib.error:
            break
        if decompressor.eof:
            length = start + len(chunk) - len(decompressor.unused_data)
            is_padded = (
                compressed[length : length + len(_EMPTY_MEMBER)] == _EMPTY_MEMBER
            )
            return bytes(uncompressed), length + is_padded * len(_EMPTY_MEMBER)
        if len(uncompressed) > _MAX_RECORD_BYTES:
            break
    return b"", 0


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check the block against a hex or Base32 digest. A missing digest or unknown algorithm passes the check."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _gzip(data: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    return compressor.compress(data) + compressor.flush()


_EMPTY_MEMBER = _gzip(b"")


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is 0 below 16 MB. Larger members get an
    empty member appended so that they also end with a zero byte.
    """
    members = (_gzip(record.as_buffer()) for record in records)
    return pa.array(
        ((member + _EMPTY_MEMBER if member[-1] else member)[:-1] for member in members),
        pa.binary(),
    )


def _parse_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"file": name, **vars(record)}
        for name, content in iter_files(batches)
        for record in iter_records(content)
    )
    while batch_rows := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)
