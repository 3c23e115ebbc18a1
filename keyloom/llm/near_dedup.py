"""Cluster near-duplicate documents by word shingle similarity and keep one document per cluster.

Documents with identical shingle sets are deduplicated first. The rest become candidate pairs if their MinHash
signatures share an LSH band. A pair must pass the Bayesian test in ``Similarity.prune`` before its texts are
fetched, and it becomes an edge only after verification against the full shingle sets.

Connected components need only a spanning set of edges, so an LSH bucket is never expanded into all of its pairs:

1. Each member is compared with the bucket's leader, the member with the smallest id. This resolves even a very large
   cluster of near duplicates with one comparison per member.
2. If the other members still span several components, those outside the bucket's largest component are compared with
   every member of a different component. No candidate pair that could merge two components is skipped.

Both steps operate on tiles: size-limited sets of members whose pairs are materialized only as arrays within a task.

Boilerplate shared by many dissimilar documents produces large buckets, and step 2 is quadratic in bucket size. The
shingles in those buckets are therefore counted first. A document that shares too few shingles with all other
components combined cannot match any of them, so it is removed from those buckets.
"""

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.inspection import task_count
from keyloom.llm import arrays
from keyloom.llm.components import connected_components
from keyloom.llm.minhash import Similarity
from keyloom.llm.scratch import filter_by_ids, store, materialize_and_count
from keyloom.llm.tasks import (
    CHUNK_BYTES,
    chunks_by_size,
    map_batches,
    map_texts,
    repartition_small_input,
    sanitize_text,
)
from keyloom.operators.skew import lookup_join

_SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"
_BUCKET_KEY = ["band", "key"]
# Within a tile, every member on the left is compared with every member on the right.
_LEFT, _RIGHT, _BOTH = 1, 2, 3
# Even a short document counts as 1 / _MEMBERS_PER_SIDE of a tile side, which limits the number of pairs per tile.
_MEMBERS_PER_SIDE = 256
# An extra leader tile costs only one more copy of the leader, so these tiles are kept small to balance the tasks.
_FOLLOWERS_PER_TILE = 32
# Above this many blocks outside a bucket's largest component, counting shingles is cheaper than comparing signatures.
_LARGE_BUCKET_CONDITION = "n_outer > 8"


def group_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = 256 * 1024
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold. ``component_id``
    is the smallest id in the connected component, and that document is kept. Texts that are null or contain no words
    have no shingles and no edges. Rows with a null id are dropped. Rows with the same id are treated as one document,
    using the text with the largest hash. Each side of a tile holds about ``tile_shingles`` shingles, which limits
    task memory without affecting the result.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    signature = map_texts(spark, similarity.sign, _SIGNATURE_SCHEMA)
    fingerprint = F.struct(
        F.xxhash64("text").alias("text_hash"), signature.alias("set")
    )
    rows = repartition_small_input(texts).select("doc_id", fingerprint.alias("it"))
    signatures = store(
        rows.groupBy("doc_id")
        .agg(F.max("it").alias("it"))
        .select("doc_id", "it.text_hash", "it.set.*")
    )

    representative = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "bands")
    ).alias("first")
    distinct_sets = store(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )
    components = _DuplicateClusterer(
        texts, distinct_sets, similarity, tile_shingles
    ).groups()

    digest_components = store(
        _with_component(distinct_sets.select("doc_id", "digest"), components).select(
            "digest", "component"
        )
    )
    component = F.coalesce("component", "doc_id")
    return lookup_join(
        signatures.select("doc_id", "n_shingles", "digest"),
        digest_components,
        "digest",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop the duplicates found by ``group_near_duplicates``, preserving all columns and any rows with a null id."""
    return filter_by_ids(
        documents,
        store(group_near_duplicates(documents, similarity).filter("NOT kept")),
        "anti",
    )


class _DuplicateClusterer:
    """Clusters documents that have distinct, non-empty shingle sets."""

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        similarity: Similarity,
        tile_shingles: int,
    ):
        self.texts = texts
        self.sets = sets
        self.similarity = similarity
        self.tile_shingles = tile_shingles

    def groups(self) -> DataFrame:
        """Return ``node`` and ``component`` for every document except the smallest id in each component."""
        followers = self._followers()
        components = connected_components(self._links(_build_leader_tiles(followers)))
        members = store(_with_component(followers, components))
        buckets, n_large_buckets = materialize_and_count(
            _find_multi_component_buckets(members), _LARGE_BUCKET_CONDITION
        )
        if n_large_buckets:
            members = store(
                self._without_loners(members, buckets.filter(_LARGE_BUCKET_CONDITION))
            )
            buckets = store(_find_multi_component_buckets(members))
        new_edges, n_edges = materialize_and_count(
            self._links(_remaining_tiles(members, buckets))
        )
        return (
            connected_components(components.union(new_edges)) if n_edges else components
        )

    def _followers(self) -> DataFrame:
        """Return each bucket's members except its ``leader``, with the fraction of a tile side each one occupies."""
        load = F.least(
            F.greatest(
                F.col("n_shingles") / self.tile_shingles, F.lit(1 / _MEMBERS_PER_SIDE)
            ),
            F.lit(1),
        )
        members = self.sets.select(
            "doc_id", load.alias("load"), F.posexplode("bands").alias(*_BUCKET_KEY)
        )
        buckets = members.groupBy(*_BUCKET_KEY).agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("n")
        )
        leaders = store(buckets.filter("n > 1").drop("n"))
        return store(
            lookup_join(members, leaders, _BUCKET_KEY).filter("doc_id != leader")
        )

    def _without_loners(
        self, members: DataFrame, large_buckets: DataFrame
    ) -> DataFrame:
        """Remove documents from the large buckets if they cannot match another component in any of those buckets."""
        flagged = lookup_join(
            members,
            large_buckets.selectExpr(*_BUCKET_KEY, "true AS in_crowd"),
            _BUCKET_KEY,
            "left",
        )
        large_bucket_docs = (
            flagged.filter("in_crowd").select("doc_id", "component").distinct()
        )
        texts = self._with_texts(
            store(
                large_bucket_docs.join(
                    self.sets.select("doc_id", "text_hash", "n_shingles"), "doc_id"
                )
            )
        )
        shingle_array = map_texts(
            members.sparkSession, self.similarity.list_shingles, "array<bigint>"
        )
        shingle_sets = store(
            texts.select(
                "doc_id", "component", "n_shingles", shingle_array.alias("shingle")
            )
        )
        shingles = shingle_sets.withColumn("shingle", F.explode("shingle"))

        shingle_flags = shingles.groupBy("shingle").agg(
            F.expr("min(component) != max(component) AS is_shared")
        )
        shared_shingles = lookup_join(
            shingles, store(shingle_flags.filter("is_shared")), "shingle", "semi"
        )
        shared_counts = shared_shingles.groupBy("doc_id", "n_shingles").agg(
            F.count("*").alias("n_shared")
        )
        candidates = shared_counts.filter(
            self.similarity.reaches(F.col("n_shared"), F.col("n_shingles"))
        )
        remaining_members = flagged.join(candidates, "doc_id", "left").filter(
            "in_crowd IS NULL OR n_shared IS NOT NULL"
        )
        return remaining_members.select(*members.columns)

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Join ``text`` onto the materialized rows by ``doc_id`` and ``text_hash``."""
        texts = filter_by_ids(self.texts, rows, "semi").withColumn(
            "text_hash", F.xxhash64("text")
        )
        return rows.join(
            texts.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"]
        )

    def _links(self, places: DataFrame) -> DataFrame:
        """Find edges between components, given tile assignments (``tile``, ``side``, ``doc_id``, ``component``)."""
        signatures = self.sets.select("doc_id", "text_hash", "n_shingles", "bands")
        members = places.join(signatures, "doc_id")
        schema = members.select(
            "tile",
            "doc_id",
            "text_hash",
            "component",
            F.array("doc_id").alias("partners"),
        ).schema
        candidates, n_candidates = materialize_and_count(
            self._map_tiles(members, _prune_candidates, schema.toNullable())
        )
        if not n_candidates:
            return candidates.selectExpr("component AS one", "component AS other")
        return self._map_tiles(
            self._with_texts(candidates), _verify_candidates, "one bigint, other bigint"
        )

    def _map_tiles(self, members: DataFrame, step: Callable, schema) -> DataFrame:
        partitioned = members.repartition(
            task_count(members), "tile"
        ).sortWithinPartitions("tile")
        return map_batches(
            partitioned,
            functools.partial(_map_complete_tiles, step, self.similarity),
            schema,
        )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _tile_id(band: Column, key: Column, row: Column, column: Column) -> Column:
    """Build a tile id. Pairs that share a band before ``band`` belong to a tile of that earlier band."""
    fields = {"band": band, "key": key, "row": row, "column": column}
    return F.struct(
        *(field.cast("bigint").alias(name) for name, field in fields.items())
    ).alias("tile")


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Split each leader's followers into tiles and replicate the leader on the left side of each tile."""
    pairs = store(followers.select("leader", "doc_id", "load").distinct())
    load = F.greatest("load", F.lit(1 / _FOLLOWERS_PER_TILE))
    leaders = store(pairs.groupBy("leader").agg(F.ceil(F.sum(load)).alias("n_blocks")))
    tile = _tile_id(F.lit(0), F.col("leader"), F.lit(0), F.col("block"))
    left = leaders.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    right = lookup_join(pairs, leaders, "leader").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "n_blocks")
    )
    leader_rows = left.select(
        tile, F.lit(_LEFT).alias("side"), F.col("leader").alias("doc_id")
    )
    return leader_rows.union(right.select(tile, F.lit(_RIGHT), "doc_id")).withColumn(
        "component", F.col("doc_id")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning several components, with the ``largest`` one and the block counts in and outside it."""
    component_loads = members.groupBy(*_BUCKET_KEY, "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("n"),
        F.sum("load").alias("total"),
        F.max(F.struct("load", "component")).alias("top"),
    )
    return buckets.filter("n > 1").selectExpr(
        *_BUCKET_KEY,
        "top.component AS largest",
        "ceil(total - top.load) AS n_outer",
        "ceil(top.load) AS n_inner"
    )


def _remaining_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles covering every pair in each multi-component bucket, except pairs within its largest component.

    Members outside the largest component fill the first ``n_outer`` blocks, and the largest component fills the rest.
    Each tile pairs an outer block with itself or with a later block.
    """
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    block = F.col("own")
    partner_block = F.col("other")
    n_outer = F.col("n_outer")
    n_partner_blocks = n_outer + F.when(in_largest, 0).otherwise(F.col("n_inner"))
    assignments = (
        lookup_join(members, buckets, _BUCKET_KEY)
        .withColumn(
            "own",
            F.when(in_largest, n_outer + F.pmod(doc_hash, "n_inner")).otherwise(
                F.pmod(doc_hash, n_outer)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
    )
    side = (
        F.when(block < partner_block, _LEFT)
        .when(block > partner_block, _RIGHT)
        .otherwise(_BOTH)
        .alias("side")
    )
    tile = _tile_id(
        F.col("band"),
        F.col("key"),
        F.least(block, partner_block),
        F.greatest(block, partner_block),
    )
    return assignments.select(tile, side, "doc_id", "component")


def _map_complete_tiles(
    step: Callable, similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted members so that no tile is split, and call ``step(similarity, members, bounds)`` on each batch."""
    pending = None
    for batch in batches:
        members = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            arrays.run_start_mask(*map(np.asarray, members["tile"].flatten()))
        )
        pending = members[starts[-1] :]
        if starts[-1]:
            yield step(similarity, members[: starts[-1]], starts)
    if pending is not None:
        yield step(similarity, pending, np.array([0, len(pending)]))


def _prune_candidates(
    similarity: Similarity, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return the members of pairs that pass pruning. Each left member lists its right-side ids in ``partners``."""
    ids, sides, components, sizes = map(
        np.asarray, members.select(["doc_id", "side", "component", "n_shingles"])
    )
    bands = arrays.from_lists(members["bands"])[0].reshape(len(members), -1)
    band_indices = np.asarray(members["tile"].field("band"))
    left_indices, right_indices = [], []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        side, component, size, signatures = (
            values[start:end] for values in (sides, components, sizes, bands)
        )
        left = np.flatnonzero(side & _LEFT)[:, None]
        right = np.flatnonzero(side & _RIGHT)
        is_candidate = (
            component[left] < component[right]
            if side[0] == _BOTH
            else component[left] != component[right]
        )
        is_candidate &= similarity.reaches(
            np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        )
        rows, columns = np.nonzero(is_candidate)
        left, right = similarity.prune(signatures, left[rows, 0], right[columns])
        earlier_bands = signatures[:, : band_indices[start]]
        is_first_collision = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
        left_indices.append(left[is_first_collision] + start)
        right_indices.append(right[is_first_collision] + start)
    left = np.concatenate(left_indices)
    right = np.concatenate(right_indices)
    partners = arrays.to_lists(
        ids[right], np.searchsorted(left, np.arange(len(members) + 1))
    )
    with_partners = members.select(
        ["tile", "doc_id", "text_hash", "component"]
    ).append_column("partners", partners)
    return with_partners.take(np.union1d(left, right))


def _verify_candidates(
    similarity: Similarity, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return edges between the components of candidate pairs whose exact Jaccard similarity meets the threshold."""
    edges = []
    tile_bytes = arrays.row_sums(np.asarray(pc.binary_length(members["text"])), bounds)
    for tile_slice in chunks_by_size(tile_bytes, CHUNK_BYTES):
        tile_offsets = (
            bounds[tile_slice.start : tile_slice.stop + 1] - bounds[tile_slice.start]
        ).tolist()
        chunk = members[bounds[tile_slice.start] : bounds[tile_slice.stop]]
        shingles, set_offsets = similarity.shingle_sets(chunk["text"])
        shingle_sets = np.split(
            pa.array(shingles).dictionary_encode().indices.to_numpy(), set_offsets[1:-1]
        )
        shingle_mask = np.zeros(len(shingles), bool)
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            edges += _verify_tile(
                similarity, chunk[start:end], shingle_sets[start:end], shingle_mask
            )
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"one": src, "other": dst})


def _verify_tile(
    similarity: Similarity,
    tile: pa.RecordBatch,
    shingle_sets: list[np.ndarray],
    shingle_mask: np.ndarray,
) -> set[tuple]:
    """Merge the tile's components as pairs are verified, skipping pairs that are already in the same component."""
    ids = np.asarray(tile["doc_id"])
    initial_labels = np.asarray(tile["component"])
    partner_ids, offsets = arrays.from_lists(tile["partners"])
    id_order = np.argsort(ids)
    partners = id_order[np.searchsorted(ids, partner_ids, sorter=id_order)]
    labels = initial_labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for member in np.flatnonzero(np.diff(offsets)):
        candidates = partners[offsets[member] : offsets[member + 1]]
        candidates = candidates[labels[candidates] != labels[member]]
        if len(candidates):
            shingle_mask[shingle_sets[member]] = True
            is_shared = shingle_mask.take(
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            )
            shingle_mask[shingle_sets[member]] = False
            n_shared = np.add.reduceat(
                is_shared,
                arrays.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            matches = candidates[
                similarity.reaches(
                    n_shared, sizes[member] + sizes[candidates] - n_shared
                )
            ]
            labels_to_merge = labels[np.append(matches, member)]
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                labels_to_merge.min()
            )
    return {
        (old, new)
        for old, new in zip(initial_labels.tolist(), labels.tolist())
        if old != new
    }
