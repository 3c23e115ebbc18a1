"""Detect documents that contain an exact or approximate match of a benchmark item.

Texts are compared as sequences of lowercased words with punctuation removed. Item-sized sliding windows, one starting
at every word, are embedded and hashed by ``keyloom.llm.cgk``. Each hash collision with an item is a candidate, which
is verified by computing the exact edit distance between the whole item and that part of the document.

Embedding is by far the most expensive step, so windows that cannot start a match are pruned first: an edit changes at
most q of an item's word q-grams, and a match must contain all the rest (Jokinen and Ukkonen's q-gram lemma).

The items' hash tables are broadcast in batches of bounded size, so the corpus is scanned but not shuffled.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays, cgk
from keyloom.llm.scratch import store
from keyloom.llm.tasks import (
    chunks_by_size,
    map_texts,
    repartition_small_input,
    text_chunks,
    temp_column_name,
    sanitize_text,
)
from keyloom.llm.words import Words
from keyloom.operators.skew import lookup_join

_MATCH_FIELDS = ("item_id", "edits", "first_word", "n_words")
_MATCHES_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])
)

# Each step of a walk is vectorized over all windows in a batch, so large batches are more efficient.
_SEARCH_BYTES = 8 * 1024**2
_SYMBOLS_PER_EMBEDDING = 200_000
# Ordinary prose shares many bigrams with any benchmark, but few longer q-grams. The most selective filter runs first.
_RUN_LENGTHS = (3, 4, 2)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    *,
    recall: float = 0.99,
    item_bytes_per_pass: int = 256 * 1024,
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items (``item_id``, ``text``) found in each document.

    A match is a span whose word-level edit distance from the item is at most ``max_edit_share`` of the item's length.
    Exact matches are always found; matches with the maximum number of random edits are found with probability
    ``recall``. Each entry holds the ``item_id`` and the ``edits``, ``first_word`` and ``n_words`` of its best match.

    Each row is evaluated on its own text, regardless of its id. Null or empty texts and items with no words never
    match. Duplicate items count once. The corpus is scanned once per ``item_bytes_per_pass`` of benchmark text, and
    the hash tables for a pass take about 60 times that much memory per task.
    """
    if not 0 <= max_edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError("max_edit_share must be in [0, 0.5) and recall in (0, 1)")
    documents = repartition_small_input(documents)
    *earlier_matchers, last_matcher = _build_matchers(
        benchmark, max_edit_share, recall, item_bytes_per_pass
    )
    if not earlier_matchers:
        return documents.withColumn("matches", last_matcher())

    key_col = temp_column_name()
    hit_col = temp_column_name()
    keyed = documents.withColumn(key_col, F.sha2(sanitize_text(), 256))
    passes = (
        store(keyed.select(key_col, F.explode(matcher()).alias(hit_col)))
        for matcher in earlier_matchers
    )
    hits = store(
        functools.reduce(DataFrame.union, passes)
        .groupBy(key_col)
        .agg(F.collect_set(hit_col).alias(hit_col))
    )
    matches = F.sort_array(F.concat(F.coalesce(hit_col, F.array()), last_matcher()))
    return (
        lookup_join(keyed, hits, key_col, "left")
        .withColumn("matches", matches)
        .drop(key_col, hit_col)
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.2, **options
) -> DataFrame:
    """Return the documents for which ``mark_contamination`` finds no matches, preserving all input columns."""
    wrapped = documents.select(F.struct("*").alias("row"), "text")
    marked = mark_contamination(wrapped, benchmark, max_edit_share, **options)
    return marked.filter(F.size("matches") == 0).select("row.*")


def _build_matchers(
    benchmark: DataFrame, max_edit_share: float, recall: float, bytes_per_pass: int
) -> list:
    """Return one function per batch of items that builds and broadcasts its index and returns the matches column."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    n_passes = math.ceil(
        (items.select(F.sum(F.octet_length("text") + 8)).first()[0] or 1)
        / bytes_per_pass
    )

    def build_matches_column(pass_index: int) -> Column:
        batch = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_index
            )
            .distinct()
            .toArrow()
        )
        index = spark.sparkContext.broadcast(
            ItemIndex.build(batch, max_edit_share, recall)
        )
        return map_texts(
            spark, lambda texts: index.value.search(texts), _MATCHES_TYPE, _SEARCH_BYTES
        )

    return [
        functools.partial(build_matches_column, pass_index)
        for pass_index in range(n_passes)
    ]


@dataclass(frozen=True)
class _HashSet:
    """A single-hash Bloom filter for well-mixed 64-bit values: about 1 in 30 false positives, no false negatives."""

    flags: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, values: np.ndarray) -> "_HashSet":
        bits = (32 * len(values) + 1).bit_length()
        flags = np.zeros(2**bits, bool)
        shift = np.uint64(64 - bits)
        flags[values >> shift] = True
        return cls(np.packbits(flags, bitorder="little"), shift)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        bit_indices = (values >> self.shift).view(np.int64)
        return (
            self.flags.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


@dataclass(frozen=True)
class _SizeClass:
    """LSH tables for the items that share a window size.

    A match of any of these items is at most ``reach`` words long and retains at least ``least_runs[q]`` of its q-grams.
    """

    size: int
    reach: int
    least_runs: dict[int, int]
    walks: tuple[cgk.Walk, ...]
    keys: np.ndarray
    items: np.ndarray
    key_set: _HashSet

    @classmethod
    def build(
        cls, size: int, items: np.ndarray, index: "ItemIndex", recall: float
    ) -> "_SizeClass":
        lengths = np.diff(index.bounds)[items]
        edits = index.edits[items]
        walks = cgk.walks_for(size, int(edits.max()), recall)
        keys = np.concatenate(
            [walk.keys(index.symbols, index.bounds[items]) for walk in walks]
        )
        order = np.argsort(keys, axis=None)
        keys = keys.ravel()[order]
        item_indices = items[order % len(items)].astype(np.int32)
        min_qgrams = {q: int((lengths - q + 1 - q * edits).min()) for q in _RUN_LENGTHS}
        return cls(
            size,
            int((lengths + edits).max()),
            min_qgrams,
            walks,
            keys,
            item_indices,
            _HashSet.of(keys),
        )

    def possible_starts(
        self, prefix_counts: dict[int, np.ndarray], n_words: int
    ) -> np.ndarray:
        """Return the start positions that pass the q-gram count filter, given prefix sums of benchmark q-gram hits."""
        (q, min_count), *other_filters = self.least_runs.items()
        counts = prefix_counts[q]
        starts = np.flatnonzero(
            counts[max(self.reach - q + 1, 0) :][:n_words] - counts[:n_words]
            >= min_count
        )
        for q, min_count in other_filters:
            counts = prefix_counts[q]
            starts = starts[
                counts[starts + max(self.reach - q + 1, 0)] - counts[starts]
                >= min_count
            ]
        return starts

    def collisions(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the distinct (start, item) pairs with an LSH collision. Duplicate windows are embedded only once."""
        hashes = functools.reduce(
            arrays.combine,
            (symbols.take(starts + i, mode="clip") for i in range(self.size)),
        )
        order = np.argsort(hashes)
        starts, offsets = starts[order], np.append(
            np.flatnonzero(arrays.run_start_mask(hashes[order])), len(starts)
        )
        distinct = starts[offsets[:-1]]
        step = max(_SYMBOLS_PER_EMBEDDING // self.size, 1)
        hits = [
            self._probe(symbols, distinct[i : i + step]) + (i << 32)
            for i in range(0, len(distinct), step)
        ]
        windows, items = np.divmod(np.concatenate(hits), 1 << 32)
        counts = np.diff(offsets)[windows]
        return np.column_stack(
            [
                starts[arrays.concat_ranges(offsets[windows], counts)],
                np.repeat(items, counts),
            ]
        )

    def _probe(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each collision packed into a bigint: window index in the high 32 bits, item index in the low 32."""
        hits = []
        for walk in self.walks:
            keys = walk.keys(symbols, starts).ravel()
            # A key of 0 means that only the padding after the window was sampled.
            positions = np.flatnonzero(self.key_set.may_hold(keys) & (keys != 0))
            left, right = (
                np.searchsorted(self.keys, keys[positions], side)
                for side in ("left", "right")
            )
            windows = np.repeat(positions % len(starts), right - left)
            hits.append(
                windows << 32 | self.items[arrays.concat_ranges(left, right - left)]
            )
        return np.unique(np.concatenate(hits))


@dataclass(frozen=True)
class ItemIndex:
    """A search index of benchmark items: ragged word hashes, maximum ``edits`` per item and LSH tables by window size.

    ``runs`` holds the word q-grams of all items, and ``own_pairs`` holds each item's bigrams hashed with its index.
    """

    item_ids: list[int | None]
    symbols: np.ndarray
    bounds: np.ndarray
    edits: np.ndarray
    runs: dict[int, _HashSet]
    own_pairs: _HashSet
    classes: list[_SizeClass]

    @classmethod
    def build(
        cls, items: pa.Table, max_edit_share: float, recall: float
    ) -> "ItemIndex":
        items = items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        symbols, offsets = _hash_normalized_words(items["text"].combine_chunks())
        lengths = np.diff(offsets)
        max_edits = np.floor(lengths * max_edit_share + 1e-9).astype(np.int64)
        qgrams = {
            q: _HashSet.of(arrays.window_hashes(symbols, q)) for q in _RUN_LENGTHS
        }
        bigrams = _HashSet.of(
            _hash_item_bigrams(
                symbols, np.arange(len(symbols)), arrays.offsets_to_row_indices(offsets)
            )
        )
        index = cls(
            items["item_id"].to_pylist(),
            symbols,
            offsets,
            max_edits,
            qgrams,
            bigrams,
            [],
        )
        sizes = np.array(
            [_window_size(length) for length in lengths.tolist()], np.int64
        )
        for size in np.unique(sizes[sizes > 0]).tolist():
            index.classes.append(
                _SizeClass.build(size, np.flatnonzero(sizes == size), index, recall)
            )
        return index

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text, in item order."""
        symbols, offsets = _hash_normalized_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for doc, item, span_start, span_end in self._plausible(
            symbols, self._stretches(symbols, offsets)
        ):
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]].tolist()
            span = symbols[span_start:span_end].tolist()
            edits, end = cgk.find_best_match(pattern, span)
            if edits <= self.edits[item]:
                start = cgk.find_match_start(pattern, span[:end], edits)
                match = (edits, span_start + start - int(offsets[doc]), end - start)
                best_matches[doc][item] = min(match, best_matches[doc].get(item, match))
        matches = [
            [(self.item_ids[item], *hits[item]) for item in sorted(hits)]
            for hits in best_matches
        ]
        return pa.array(matches, _ARROW_MATCHES_TYPE)

    def _collisions(self, symbols: np.ndarray) -> np.ndarray:
        """Embed the windows that pass the q-gram filter and look them up in the LSH tables."""
        padding = np.zeros(
            max((size_class.reach for size_class in self.classes), default=0)
            + max(self.runs),
            bool,
        )
        hit_masks = {
            q: qgrams.may_hold(arrays.window_hashes(symbols, q))
            for q, qgrams in self.runs.items()
        }
        prefix_counts = {
            q: arrays.lengths_to_offsets(np.append(mask, padding)).astype(np.int32)
            for q, mask in hit_masks.items()
        }
        collisions = [np.empty((0, 2), np.int64)]
        for size_class in self.classes:
            starts = size_class.possible_starts(prefix_counts, len(symbols))
            if len(starts):
                collisions.append(size_class.collisions(symbols, starts))
        return np.concatenate(collisions)

    def _stretches(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (document, item, start, end) row for each candidate span around a collision, merging overlaps."""
        starts, items = self._collisions(symbols).T
        order = np.lexsort((starts, items))
        starts, items = starts[order], items[order]
        docs = np.searchsorted(offsets, starts, "right") - 1
        max_lengths = (np.diff(self.bounds) + self.edits)[items]
        span_starts = np.maximum(starts - max_lengths, offsets[docs])
        span_ends = np.minimum(starts + 2 * max_lengths, offsets[docs + 1])
        is_first = arrays.run_start_mask(items, docs) | (
            span_starts > np.roll(span_ends, 1)
        )
        is_last = np.roll(is_first, -1)
        return np.column_stack(
            [docs[is_first], items[is_first], span_starts[is_first], span_ends[is_last]]
        )

    def _plausible(self, symbols: np.ndarray, spans: np.ndarray) -> Iterator[list[int]]:
        """Yield spans that share enough bigrams with their item to match. Common words cause many false positives."""
        for chunk in chunks_by_size(spans[:, 3] - spans[:, 2], _SYMBOLS_PER_EMBEDDING):
            _, items, span_starts, span_ends = spans[chunk].T
            lengths = span_ends - span_starts
            bigrams = _hash_item_bigrams(
                symbols,
                arrays.concat_ranges(span_starts, lengths),
                np.repeat(items, lengths),
            )
            n_shared = arrays.row_sums(
                self.own_pairs.may_hold(bigrams), arrays.lengths_to_offsets(lengths)
            )
            yield from spans[chunk][
                n_shared >= (np.diff(self.bounds) - 1 - 2 * self.edits)[items]
            ].tolist()


def _hash_item_bigrams(
    symbols: np.ndarray, positions: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Hash the bigram at each position together with the corresponding item index."""
    bigrams = arrays.combine(
        symbols[positions], symbols.take(positions + 1, mode="clip")
    )
    return arrays.combine(bigrams, items.astype(np.uint64))


def _window_size(n_words: int) -> int:
    """Round an item's length down by less than an eighth, so that items of similar length share a window size."""
    return n_words - n_words % 2 ** max(n_words.bit_length() - 4, 0)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, after lowercasing and keeping only Unicode letters, marks and digits."""
    hashes, counts = [], []
    for chunk in text_chunks(texts, 2 * 1024**2):
        words = Words.split(texts[chunk])
        words = words.respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
            )
        )
        hashes.append(words.hashes())
        counts.append(words.counts)
    return np.concatenate(hashes), arrays.lengths_to_offsets(np.concatenate(counts))
