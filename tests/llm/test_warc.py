"""Tests for WARC I/O and the fixity audit. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib

from keyloom.llm import fixity, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_rows_equal, make_df, get_query_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
FILES_SCHEMA = "file string, content binary"


def make_warc_record(index: int, block: bytes | None = None) -> bytes:
    block = block or generate_prose(index, 300).encode()
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = (
        f"WARC-Target-URI: http://a.test/{index}\r\nWARC-Block-Digest: sha1:{digest}"
    )
    return (
        f"WARC/1.0\r\n{headers}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


UNCOMPRESSED_RECORDS = [make_warc_record(index) for index in range(1200)]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def record_offset(records: list[bytes], index: int) -> int:
    return sum(map(len, records[:index]))


def replace_record(records: list[bytes], index: int, replacement: bytes) -> bytes:
    return b"".join([*records[:index], replacement, *records[index + 1 :]])


def flip_bit(record: bytes) -> bytes:
    return record[:300] + bytes([record[300] ^ 1]) + record[301:]


def write_fixity_trees(spark, output_dir, files):
    return fixity.write_merkle_trees(
        make_df(spark, FILES_SCHEMA, files).selectExpr(
            "*", "1 AS level", "2 AS offset"
        ),
        str(output_dir),
    )


def test_pages_round_trip_through_valid_gzip_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        "long " * 3_500_000,
    ]
    pages = [(n, f"http://é.test/{n}", text) for n, text in enumerate(texts)]
    archive_dir = tmp_path / "an archive"
    pages_df = make_df(
        spark, PAGES_SCHEMA, [*pages, pages[3], (None, None, "x"), (1, "a\r\nb", "y")]
    )
    warc.write_warc(pages_df, str(archive_dir), file_bytes=400)
    records_df = warc.read_records(warc.read_archive(spark, str(archive_dir)))
    expected = [
        *((url, text or "") for _, url, text in [*pages, pages[3]]),
        ("about:blank", "x"),
        ("a%0D%0Ab", "y"),
    ]
    assert_rows_equal(
        records_df.filter("state = 'intact'").selectExpr(
            "headers['warc-target-uri']", "string(block)"
        ),
        expected,
    )

    files = {
        path.name: path.read_bytes()
        for path in archive_dir.glob("part-*")
        if path.stat().st_size
    }
    assert_rows_equal(
        records_df.groupBy("file").sum("length"),
        [(name, len(content)) for name, content in files.items()],
    )
    assert len(files) > 1 and all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\n")
        for content in files.values()
    )


def test_audit_reports_exactly_the_corrupted_records(spark, tmp_path):
    uncompressed = b"".join(UNCOMPRESSED_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    forged_record = make_warc_record(7, generate_prose(7, 300).upper().encode())
    replicas = {
        "same": (gzipped, gzipped),
        "empty": (b"", None),
        "flipped in gzip": (
            gzipped,
            replace_record(GZIPPED_RECORDS, 900, flip_bit(GZIPPED_RECORDS[900])),
        ),
        "flipped in plain": (
            replace_record(
                UNCOMPRESSED_RECORDS, 1100, flip_bit(UNCOMPRESSED_RECORDS[1100])
            ),
            uncompressed,
        ),
        "bytes lost": (
            gzipped,
            replace_record(
                GZIPPED_RECORDS, 5, GZIPPED_RECORDS[5][:40] + GZIPPED_RECORDS[5][90:]
            ),
        ),
        "record lost": (uncompressed, replace_record(UNCOMPRESSED_RECORDS, 600, b"")),
        "cut": (gzipped, gzipped[: record_offset(GZIPPED_RECORDS, 1198) + 20]),
        "junk added": (uncompressed + b"junk", uncompressed),
        "forged": (
            uncompressed,
            replace_record(UNCOMPRESSED_RECORDS, 7, forged_record),
        ),
    }
    left = [
        *((name, pair[0]) for name, pair in replicas.items()),
        ("lost", gzipped),
        ("same", gzipped),
        (None, b"x"),
    ]
    right = [(name, pair[1]) for name, pair in replicas.items()]
    report_df = fixity.audit_replicas(
        write_fixity_trees(spark, tmp_path / "left", left),
        write_fixity_trees(spark, tmp_path / "right", right),
    )
    assert_rows_equal(
        report_df.select("file", "status", "at_fault", "offset", "target_uri"),
        [
            ("same", "intact", None, 0, None),
            ("empty", "intact", None, 0, None),
            ("lost", "missing_file", "right", 0, None),
            (
                "flipped in gzip",
                "unreadable",
                "right",
                record_offset(GZIPPED_RECORDS, 900),
                "http://a.test/900",
            ),
            (
                "flipped in plain",
                "bad_digest",
                "left",
                record_offset(UNCOMPRESSED_RECORDS, 1100),
                "http://a.test/1100",
            ),
            (
                "bytes lost",
                "unreadable",
                "right",
                record_offset(GZIPPED_RECORDS, 5),
                "http://a.test/5",
            ),
            (
                "record lost",
                "missing_record",
                "right",
                record_offset(UNCOMPRESSED_RECORDS, 600),
                "http://a.test/600",
            ),
            (
                "cut",
                "unreadable",
                "right",
                record_offset(GZIPPED_RECORDS, 1198),
                "http://a.test/1198",
            ),
            (
                "cut",
                "missing_record",
                "right",
                record_offset(GZIPPED_RECORDS, 1199),
                "http://a.test/1199",
            ),
            ("junk added", "unreadable", "left", len(uncompressed), None),
            (
                "forged",
                "differs",
                None,
                record_offset(UNCOMPRESSED_RECORDS, 7),
                "http://a.test/7",
            ),
        ],
    )


def test_audit_reports_reordered_records(spark, tmp_path):
    left = UNCOMPRESSED_RECORDS[0] + UNCOMPRESSED_RECORDS[1] + UNCOMPRESSED_RECORDS[2]
    right = UNCOMPRESSED_RECORDS[1] + UNCOMPRESSED_RECORDS[0] + UNCOMPRESSED_RECORDS[2]
    report_df = fixity.audit_replicas(
        write_fixity_trees(spark, tmp_path / "a", [("f", left)]),
        write_fixity_trees(spark, tmp_path / "b", [("f", right)]),
    )
    assert {row.target_uri for row in report_df.collect()} == {
        "http://a.test/0",
        "http://a.test/1",
    }


def test_audit_skips_lower_levels_when_merkle_roots_match(spark, tmp_path):
    tree_df = write_fixity_trees(
        spark, tmp_path / "tree", [("f", b"".join(GZIPPED_RECORDS))]
    )
    for level in range(fixity.ROOT_LEVEL):
        for path in (tmp_path / "tree" / f"level={level}").glob("*.parquet"):
            path.write_bytes(b"not to be read")
    assert_rows_equal(
        fixity.audit_replicas(tree_df, tree_df).select("status", "n_records"),
        [("intact", len(GZIPPED_RECORDS))],
    )
    assert "Exchange" not in get_query_plan(tree_df)


def test_empty_tables(spark, tmp_path):
    warc.write_warc(make_df(spark, PAGES_SCHEMA), str(tmp_path / "archive"))
    tree_df = fixity.write_merkle_trees(
        warc.read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "tree")
    )
    assert fixity.audit_replicas(tree_df, tree_df).collect() == []
