"""Deduplicate repeated substrings across a corpus, keeping the first occurrence of each.

Most word windows are unique, so they are first counted in a count-min sketch, which never underestimates. Only
windows with an estimated count of two or more are grouped exactly. The sketch is sharded and the shard count grows
with the corpus, so it is never broadcast and never saturates.

Documents are hash-partitioned into blocks of a few megabytes; that is the only time their text is shuffled. Blocks
and shards then exchange integer arrays:

1. Each block emits the non-zero entries of its local sketch. Each shard merges them and returns to every block the
   keys that are estimated to be duplicates.
2. Each block emits the fingerprint and first position of those candidate windows only. Each shard groups by
   fingerprint and returns to every block the positions that are not the first occurrence in the corpus.

A block emits each distinct window once, so a substring in a third of all documents costs only one entry per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from keyloom.inspection import max_partition_bytes
from keyloom.llm import arrays
from keyloom.llm.tasks import prepare_workers, sanitize_text
from keyloom.llm.words import Words

_BLOCKS_PER_TASK = 4
_MIN_BLOCK_BYTES = 64 * 1024
_MAX_DOC_ID = np.iinfo(np.int64).max
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_PARTIAL_SKETCH_SCHEMA = "shard int, block int, keys array<int>, counts array<tinyint>"
_ESTIMATE_SCHEMA = "block int, shard int, keys array<int>"
_CANDIDATE_SCHEMA = (
    "shard int, block int, keys array<int>, checks array<bigint>, doc_ids array<bigint>, places array<int>,"
    " settled array<int>"
)
_DUPLICATE_POSITIONS_SCHEMA = "block int, places array<int>"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " removed array<struct<first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class CountMinConfig:
    """Dimensions of one count-min sketch shard. They affect only the number of false-positive candidates.

    A 32-bit key maps to one counter in each row. A single block leaves nearly all counters at zero, so its sketch is
    shuffled in sparse form, as keys and counts; a dense sketch per block would scale with the whole corpus.
    """

    depth: int = 3
    counters_per_key: float = 4.0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum sparse sketches into ``depth`` rows of counters that saturate at 255."""
        width = max(math.ceil(self.counters_per_key * len(keys)), 1)
        rows = (
            np.bincount(self._columns(keys, row, width), counts, width)
            for row in range(self.depth)
        )
        return np.array([row.clip(max=255, out=row).astype(np.uint8) for row in rows])

    def estimate(self, counters: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's minimum counter: an upper bound on its true count, capped at 255."""
        return np.min(
            [
                counts[self._columns(keys, row, len(counts))]
                for row, counts in enumerate(counters)
            ],
            axis=0,
        )

    @staticmethod
    def _columns(keys: np.ndarray, row: int, width: int) -> np.ndarray:
        hashed = arrays.combine(
            keys.astype(np.uint64) ^ np.uint64(row << 40), np.uint64(row)
        )
        return ((hashed >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).view(
            np.int64
        )


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = 20,
    *,
    sketch: CountMinConfig = CountMinConfig(),
    block_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that duplicates an earlier window.

    A window is earlier if it has a smaller ``doc_id`` or starts earlier in the same document. Windows are taken from
    the original input and compared by a 96-bit fingerprint within a shard. Returns one row per input row: ``doc_id``,
    the ``text`` without those words and their trailing whitespace, ``n_words``, ``n_removed``, and the ``removed``
    word spans (zero-based).

    A null text stays null and has no words; a text shorter than a window is unchanged. A null ``doc_id`` sorts last.
    Rows that share an id are separate documents in a deterministic order, so a duplicate row has its words removed.

    A task needs about 30 times ``block_bytes`` of memory. The default is a quarter of the session's input split size.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.when(F.col("text").isNotNull(), sanitize_text()).alias("text"),
    )
    n_bytes = (
        texts.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
            0
        ]
        or 1
    )
    min_blocks = min(
        spark.sparkContext.defaultParallelism * _BLOCKS_PER_TASK,
        n_bytes // _MIN_BLOCK_BYTES,
    )
    n_blocks = max(
        math.ceil(
            n_bytes / (block_bytes or max_partition_bytes(spark) / _BLOCKS_PER_TASK)
        ),
        min_blocks,
    )
    hasher = _WindowHasher(window_words, n_shards=n_blocks)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(math.ceil(n_blocks / _BLOCKS_PER_TASK), key).groupBy(key)

    blocks = repartition_and_group(
        texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        ),
        "block",
    )
    partial_sketches = repartition_and_group(
        blocks.applyInArrow(
            lambda block: _sketch_block(block, hasher), _PARTIAL_SKETCH_SCHEMA
        ),
        "shard",
    )
    estimates = repartition_and_group(
        partial_sketches.applyInArrow(
            lambda shard: _merge_sketches(shard, sketch), _ESTIMATE_SCHEMA
        ),
        "block",
    )
    candidates = blocks.cogroup(estimates).applyInArrow(
        lambda block, block_estimates: _find_candidates(block, block_estimates, hasher),
        _CANDIDATE_SCHEMA,
    )
    duplicates = repartition_and_group(
        repartition_and_group(candidates, "shard").applyInArrow(
            _find_duplicate_positions, _DUPLICATE_POSITIONS_SCHEMA
        ),
        "block",
    )
    return blocks.cogroup(duplicates).applyInArrow(
        lambda block, block_duplicates: _deduplicate_block(
            block, block_duplicates, window_words
        ),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _WindowHasher:
    """Fingerprints word windows. A window's position is the index of its first word within the block."""

    width: int
    n_shards: int

    def cells(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return a packed key per window: its shard in the high 32 bits, its key within the shard in the low 32."""
        hashes = arrays.window_hashes(words.hashes(0), self.width)[positions]
        shards = (hashes >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        return (shards << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)

    def checks(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return an independent 64-bit checksum per window, to distinguish windows whose packed keys collide."""
        return arrays.window_hashes(words.hashes(1), self.width)[positions].view(
            np.int64
        )


def _sketch_block(block: pa.Table, hasher: _WindowHasher) -> pa.Table:
    words = Words.split(_get_texts(block))
    packed_keys, counts = np.unique(
        hasher.cells(words, words.window_starts(hasher.width)), return_counts=True
    )
    return _group_by_shard(
        block, packed_keys, counts=np.minimum(counts, 2).astype(np.int8)
    )


def _merge_sketches(partial_sketches: pa.Table, sketch: CountMinConfig) -> pa.Table:
    keys, offsets = arrays.from_lists(partial_sketches["keys"])
    counters = sketch.merge(
        keys.view(np.uint32), arrays.from_lists(partial_sketches["counts"])[0]
    )
    is_candidate = sketch.estimate(counters, keys.view(np.uint32)) >= 2
    key_lists = arrays.to_lists(
        keys[is_candidate], arrays.lengths_to_offsets(is_candidate)[offsets]
    )
    return (
        partial_sketches.select(["block", "shard"])
        .append_column("keys", key_lists)
        .filter(_is_non_empty(key_lists))
    )


def _find_candidates(
    block: pa.Table, estimates: pa.Table, hasher: _WindowHasher
) -> pa.Table:
    block = _sort_block(block)
    words = Words.split(_get_texts(block))
    positions = words.window_starts(hasher.width)
    packed_keys = hasher.cells(words, positions)
    keys, offsets = arrays.from_lists(estimates["keys"])
    candidate_keys = np.repeat(
        estimates["shard"].to_numpy().astype(np.int64), np.diff(offsets)
    ) << 32 | keys.view(np.uint32)
    is_candidate = np.asarray(pc.is_in(packed_keys, pa.array(candidate_keys)))
    positions = positions[is_candidate].astype(np.int32)
    packed_keys = packed_keys[is_candidate]
    checksums = hasher.checks(words, positions)

    order = np.lexsort((checksums, packed_keys))
    is_first = arrays.run_start_mask(packed_keys[order], checksums[order])
    first_indices = order[is_first]
    local_duplicates = np.sort(positions[order[~is_first]])
    doc_ids = (
        block["doc_id"]
        .fill_null(_MAX_DOC_ID)
        .to_numpy()[words.owners[positions[first_indices]]]
    )
    candidates = _group_by_shard(
        block,
        packed_keys[first_indices],
        checks=checksums[first_indices],
        doc_ids=doc_ids,
        places=positions[first_indices],
    )
    # Duplicates within the block need no cross-block check. Attach them to one row; its shard passes them through.
    passthrough_row = block["block"][0].as_py() % max(candidates.num_rows, 1)
    offsets = np.where(
        np.arange(candidates.num_rows + 1) > passthrough_row, len(local_duplicates), 0
    )
    return candidates.append_column(
        "settled", arrays.to_lists(local_duplicates, offsets)
    )


def _find_duplicate_positions(suspects: pa.Table) -> pa.Table:
    keys, checksums, doc_ids = (
        arrays.from_lists(suspects[name])[0] for name in ("keys", "checks", "doc_ids")
    )
    positions, offsets = arrays.from_lists(suspects["places"])
    order = np.lexsort(
        (
            np.repeat(suspects["block"].to_numpy(), np.diff(offsets)),
            doc_ids,
            keys,
            checksums,
        )
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~arrays.run_start_mask(checksums[order], keys[order])
    cross_block_duplicates = arrays.to_lists(
        positions[is_duplicate], arrays.lengths_to_offsets(is_duplicate)[offsets]
    )
    local_duplicates = arrays.to_lists(*arrays.from_lists(suspects["settled"]))
    tables = (
        suspects.select(["block"]).append_column("places", lists)
        for lists in (cross_block_duplicates, local_duplicates)
    )
    return pa.concat_tables(
        table.filter(_is_non_empty(table["places"])) for table in tables
    )


def _deduplicate_block(block: pa.Table, duplicates: pa.Table, width: int) -> pa.Table:
    block = _sort_block(block)
    content, text_offsets = arrays.text_bytes(_get_texts(block))
    word_starts = _word_starts(content, text_offsets)
    offsets = np.searchsorted(word_starts, text_offsets)
    is_removed = arrays.window_coverage_mask(
        arrays.from_lists(duplicates["places"])[0], width, len(word_starts)
    )

    # A word's byte segment extends to the next word or text; a text's leading whitespace belongs to no word.
    segment_starts = np.insert(word_starts, offsets[:-1], text_offsets[:-1])
    keep_mask = np.insert(~is_removed, offsets[:-1], True)
    lengths = np.diff(segment_starts, append=len(content))
    output_offsets = arrays.lengths_to_offsets(lengths * keep_mask)[
        offsets + np.arange(len(offsets))
    ]
    output_texts = arrays.to_texts(
        content[np.repeat(keep_mask, lengths)], output_offsets
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pc.if_else(pc.is_valid(block["text"]), output_texts, None),
            "n_words": np.diff(offsets),
            "n_removed": arrays.row_sums(is_removed, offsets),
            "removed": _flagged_spans(is_removed, offsets),
        }
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block's rows deterministically, independent of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_texts(block: pa.Table) -> pa.Array:
    return block["text"].fill_null("").combine_chunks()


def _is_non_empty(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pc.greater(pc.list_value_length(lists), 0)


def _group_by_shard(
    block: pa.Table, packed_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group sorted packed keys into one row per shard, collecting the keys and the other columns into lists."""
    shards = (packed_keys >> 32).astype(np.int32)
    starts = np.flatnonzero(arrays.run_start_mask(shards))
    offsets = np.append(starts, len(packed_keys))
    columns = {"keys": packed_keys.astype(np.int32), **columns}
    lists = {name: arrays.to_lists(values, offsets) for name, values in columns.items()}
    return pa.table(
        {
            "shard": shards[starts],
            "block": pa.repeat(block["block"][0], len(starts)),
            **lists,
        }
    )


def _word_starts(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_space = _IS_SPACE[content]
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[text_offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _flagged_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the start index and length of each span of flagged words, per text."""
    positions = np.flatnonzero(mask)
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.flatnonzero(
        arrays.run_start_mask(row_indices, positions - np.arange(len(positions)))
    )
    spans = arrays.to_struct(
        first_word=(positions - offsets[row_indices])[starts],
        n_words=np.diff(starts, append=len(positions)),
    )
    return arrays.to_lists(
        spans, np.searchsorted(row_indices[starts], np.arange(len(offsets)))
    )
