"""Audit two replicas of a WARC archive with Merkle trees and locate the records that differ.

Each file has its own tree. Leaves are the hashes of the stored records, and each internal node hashes, in order, the
children that start within its offset range. Ranges are fixed, so corruption only changes the hashes along one path.
Trees are small enough to persist and can be built locally at each replica. Comparison starts at the roots and descends
only into mismatched nodes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.llm import warc
from keyloom.llm.scratch import store, materialize_and_count
from keyloom.llm.tasks import map_batches

# Log2 of the offset range width at each level above the leaves. The last entry is for the root.
RANGE_BITS = (16, 21, 26, 62)
ROOT_LEVEL = len(RANGE_BITS)

_NODE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "n_records": pa.int64(),
        "digest": pa.binary(),
        "state": pa.string(),
        "target_uri": pa.string(),
        "level": pa.int32(),
    }
)

# If unreadable data exists on only one side, that side is at fault. Otherwise, any side without an intact record is.
_AT_FAULT_SQL = f"""CASE
    WHEN left.state = '{warc.UNREADABLE}' AND right IS NULL THEN 'left'
    WHEN right.state = '{warc.UNREADABLE}' AND left IS NULL THEN 'right'
    WHEN left IS NULL OR left.state != '{warc.INTACT}'
        THEN IF(right IS NULL OR right.state != '{warc.INTACT}', 'both', 'left')
    WHEN right IS NULL OR right.state != '{warc.INTACT}' THEN 'right' END"""


def write_merkle_trees(archive: DataFrame, path: str) -> DataFrame:
    """Build a Merkle tree for each file from ``warc.read_archive``, write the trees to ``path`` and read them back.

    Hashing takes a single pass with no shuffle. Rows with a null file name are ignored. A file with empty or null
    content has only a root node.
    """
    files = archive.select("file", "content").where("file IS NOT NULL")
    map_batches(files, _hash_files, from_arrow_schema(_NODE_SCHEMA)).write.partitionBy(
        "level"
    ).parquet(path)
    return read_merkle_trees(archive.sparkSession, path)


def read_merkle_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes written by ``write_merkle_trees``. Partitioning by level lets the roots be read on their own."""
    return spark.read.schema(from_arrow_schema(_NODE_SCHEMA)).parquet(path)


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two replicas' trees. Return one row per identical or missing file, and one per finding in other files.

    The file-level ``status`` is ``intact`` or ``missing_file``. For the record at an ``offset``, it is ``unreadable``
    or ``bad_digest`` if one side fails its own integrity checks, ``missing_record`` if one side has no record there,
    and ``differs`` if both are intact. ``at_fault`` identifies the faulty side (``left``, ``right`` or ``both``) when
    it can be determined. Intact records that were only shifted by earlier corruption are not reported. Duplicate rows
    for a file count once. Identical corruption in both replicas is not detected; use ``warc.read_records`` to find it.
    """
    roots = store(
        _align_replicas(
            *(tree.where(F.col("level") == ROOT_LEVEL) for tree in (left, right))
        )
    )
    resolved_files = roots.where(
        "left IS NULL OR right IS NULL OR left.digest = right.digest"
    )
    report = _format_findings(
        resolved_files,
        F.when(F.expr("left.digest = right.digest"), "intact").otherwise(
            "missing_file"
        ),
    )

    mismatches = roots.where("left.digest != right.digest")
    for level in reversed(range(ROOT_LEVEL)):
        pairs = _align_replicas(
            *(_get_child_nodes(tree, mismatches, level) for tree in (left, right))
        )
        mismatches, n_mismatches = materialize_and_count(
            pairs.where("NOT left.digest <=> right.digest")
        )
        if not n_mismatches:
            return report
    error_states = F.array_remove(
        F.array_compact(F.array("left.state", "right.state")), warc.INTACT
    )
    fallback_status = F.when(
        F.expr("left IS NULL OR right IS NULL"), "missing_record"
    ).otherwise("differs")
    return report.union(
        _format_findings(
            _drop_shifted_records(mismatches),
            F.coalesce(F.array_max(error_states), fallback_status),
        )
    )


def _align_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    node = F.struct("length", "n_records", "digest", "state", "target_uri")
    sides = left.select("file", "offset", node.alias("left")), right.select(
        "file", "offset", node.alias("right")
    )
    return _pair_nodes(*sides)


def _pair_nodes(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy("file", "offset").agg(
        F.max("left").alias("left"), F.max("right").alias("right")
    )


def _get_child_nodes(tree: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    parent_offset = F.shiftleft(
        F.shiftright("offset", RANGE_BITS[level]), RANGE_BITS[level]
    )
    nodes = tree.where(F.col("level") == level).withColumn("parent", parent_offset)
    return nodes.join(
        parents.selectExpr("file", "offset AS parent"), ["file", "parent"], "semi"
    )


def _drop_shifted_records(pairs: DataFrame) -> DataFrame:
    """Drop records whose digest occurs equally often on both sides, unless that would leave a file with no findings."""
    sides = pairs.unpivot(["file", "offset"], ["left", "right"], "side", "node").where(
        "node IS NOT NULL"
    )
    records = sides.withColumn("digest", F.col("node.digest"))
    count_diffs = records.groupBy("file", "digest").agg(
        F.sum(F.expr("IF(side = 'left', 1, -1)")).alias("surplus")
    )
    unmatched = store(
        records.join(count_diffs.where("surplus != 0"), ["file", "digest"], "semi")
    )
    findings = unmatched.unionByName(records.join(unmatched, "file", "anti"))

    def select_side(side: str) -> DataFrame:
        return findings.where(F.col("side") == side).selectExpr(
            "file", "offset", f"node AS {side}"
        )

    return _pair_nodes(select_side("left"), select_side("right"))


def _format_findings(pairs: DataFrame, status: Column) -> DataFrame:
    return pairs.select(
        "file",
        status.alias("status"),
        F.expr(_AT_FAULT_SQL).alias("at_fault"),
        "offset",
        F.greatest("left.length", "right.length").alias("length"),
        F.greatest("left.n_records", "right.n_records").alias("n_records"),
        F.coalesce("left.target_uri", "right.target_uri").alias("target_uri"),
        *(
            F.lower(F.hex(f"{side}.digest")).alias(f"{side}_digest")
            for side in ("left", "right")
        ),
    )


def _hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, content in warc.iter_files(batches):
        nodes = [
            _build_leaf_node(record, content) for record in warc.iter_records(content)
        ]
        for level in range(ROOT_LEVEL + 1):
            if level:
                bits = RANGE_BITS[level - 1]
                ranges = groupby(nodes, lambda node: node["offset"] >> bits << bits)
                nodes = [
                    _build_parent_node(offset, list(children))
                    for offset, children in ranges
                ]
            if level == ROOT_LEVEL and not nodes:
                nodes = [_build_parent_node(0, [])]
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "level": level, **node} for node in nodes],
                _NODE_SCHEMA,
            )


def _build_leaf_node(record: warc.Record, content: memoryview) -> dict:
    # As in RFC 6962, a prefix byte provides domain separation between leaf and internal node hashes.
    digest = hashlib.sha256(
        b"\0" + content[record.offset : record.offset + record.length]
    ).digest()
    leaf_fields = {
        "digest": digest,
        "state": record.state,
        "target_uri": record.headers.get("warc-target-uri"),
    }
    return {
        "offset": record.offset,
        "length": record.length,
        "n_records": 1,
        **leaf_fields,
    }


def _build_parent_node(offset: int, children: list[dict]) -> dict:
    payload = b"".join(
        child["offset"].to_bytes(8, "big") + child["digest"] for child in children
    )
    totals = {
        field: sum(child[field] for child in children)
        for field in ("length", "n_records")
    }
    return {
        "offset": offset,
        "digest": hashlib.sha256(b"\1" + payload).digest(),
        **totals,
    }
