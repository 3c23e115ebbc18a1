"""Rule-based quality filtering: basic counts first, then metrics from public tokenizers.

A vocabulary trained on natural text encodes it in few, varied tokens. Noisy text needs many short tokens,
out-of-vocabulary characters fall back to bytes, and repetition lowers token entropy. Typical values vary widely
between languages and scripts, so each has its own accepted ranges (bands).
"""

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm.quantiles import quantiles
from keyloom.llm.scratch import store
from keyloom.llm.tasks import (
    BATCH_BYTES,
    chunks_by_size,
    map_texts,
    repartition_small_input,
    text_chunks,
)
from keyloom.llm.vocabularies import piece_model, rank_encoding, read_vocabulary
from keyloom.llm.words import Words, split_non_blank_lines
from keyloom.operators.skew import lookup_join
from keyloom.schemas import columns_ddl

# Unicode names of the scripts to detect; any other text is classified as "Other".
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Thai Han Hiragana Katakana Hangul".split()
# Entropy is averaged over windows of about this many tokens, so that it does not depend on text length.
ENTROPY_WINDOW = 128

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)
_METRIC_COLUMNS = (
    "chars_per_token",
    "chars_per_byte_token",
    "byte_fallback_share",
    "token_entropy",
)
_METRICS_SCHEMA = f"{columns_ddl(_COUNT_COLUMNS, 'bigint')}, {columns_ddl(_METRIC_COLUMNS, 'double')}, script string"
_BOUND_SIGNS = {"low": -1, "high": 1}
# Allow for an occasional emoji or foreign name.
_TOLERATED_FALLBACK_RATIO = 0.05
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Each distinct word is tokenized once per batch of this size.
_SHARED_BYTES = 2 * BATCH_BYTES


@dataclass(frozen=True)
class BaseRules:
    """Require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in repeated n-grams."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def apply_quality_rules(
    documents: DataFrame,
    rules: BaseRules = BaseRules(),
    *,
    bands: DataFrame | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the ``compute_document_metrics`` columns, the names of the ``out_of_band`` metrics, and a ``kept`` flag.

    If ``bands`` is omitted, it is fitted on these documents. Groups without bands are only checked by the base rules.
    """
    metrics = compute_document_metrics(documents, rules, folder=folder)
    if bands is None:
        metrics = store(metrics)
        bands = store(fit_metric_bounds(metrics))
    violations = (
        F.when(~F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), name)
        for name in _METRIC_COLUMNS
    )
    checked = lookup_join(metrics, bands, "band_group", "left").withColumn(
        "out_of_band", F.array_compact(F.array(*violations))
    )
    return checked.selectExpr(
        *metrics.columns,
        "out_of_band",
        "NOT base_failed AND size(out_of_band) = 0 AS kept",
    )


def compute_document_metrics(
    documents: DataFrame,
    rules: BaseRules = BaseRules(),
    *,
    folder: str | None = None,
    pieces: str = "piece_bpe_32k.model",
    byte_ranks: str = "byte_bpe_multi_50k.tiktoken",
) -> DataFrame:
    """Compute counts and metrics for each input row, along with its ``doc_id``, ``base_failed`` and ``band_group``.

    ``word_chars`` counts code points in words, ``n_symbols`` occurrences of ``#*$%&|<>``, and ``n_dup_lines`` non-blank
    lines that duplicate an earlier line. ``chars_per_byte_token`` uses the byte-level vocabulary and the other metrics
    use SentencePiece; ``token_entropy`` is 1 if no token repeats within a window. ``band_group`` is the ``lang`` column
    where available, otherwise the dominant ``script``. Null text has no words, and the metrics are null when there are
    no tokens.
    """
    spark = documents.sparkSession
    vocabularies = spark.sparkContext.broadcast(
        [read_vocabulary(spark, name, folder) for name in (pieces, byte_ranks)]
    )
    window = rules.repeat_window
    metrics_struct = map_texts(
        spark,
        lambda texts: _compute_metrics(texts, window, *vocabularies.value),
        _METRICS_SCHEMA,
        _SHARED_BYTES,
    )
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    metrics = repartition_small_input(
        documents.select("doc_id", "text", lang.cast("string").alias("lang"))
    ).withColumn("it", metrics_struct)
    derived_columns = {
        "base_failed": rules.failed(),
        "band_group": F.coalesce("lang", "script"),
    }
    return (
        metrics.select("doc_id", "lang", "it.*")
        .withColumns(derived_columns)
        .drop("lang")
    )


def fit_metric_bounds(
    metrics: DataFrame, iqr_multiplier: float = 4.0, tolerance: float = 0.2
) -> DataFrame:
    """Fit ``<metric>_low`` and ``<metric>_high`` per ``band_group`` on all documents that pass the base rules.

    Duplicate texts count once. The bounds lie ``iqr_multiplier`` interquartile ranges on either side of the median. To
    avoid rejecting normal text in small or uniform groups, they always allow tokens to be longer, shorter or less
    varied by the fraction ``tolerance``. Entropy has no upper bound, because short texts repeat less.
    """
    median = F.col("median")
    iqr_margin = iqr_multiplier * (F.col("upper") - F.col("lower"))
    min_margins = {
        "chars_per_token": tolerance * median,
        "chars_per_byte_token": tolerance * median,
        "byte_fallback_share": F.lit(_TOLERATED_FALLBACK_RATIO),
        # Entropy is the logarithm of the effective number of distinct tokens.
        "token_entropy": F.lit(-math.log(1 - tolerance, ENTROPY_WINDOW)),
    }

    def compute_bound(name: str, sign: int) -> Column:
        return F.max(
            F.when(
                F.col("measure") == name,
                median + sign * F.greatest(iqr_margin, min_margins[name]),
            )
        )

    deduplicated = (
        metrics.filter("NOT base_failed")
        .select("band_group", "n_tokens", *_METRIC_COLUMNS)
        .distinct()
    )
    values = deduplicated.unpivot(
        "band_group", list(_METRIC_COLUMNS), "measure", "value"
    )
    quartiles = quantiles(
        values,
        "value",
        {"lower": 0.25, "median": 0.5, "upper": 0.75},
        ["band_group", "measure"],
    )
    bounds = (
        compute_bound(name, sign).alias(f"{name}_{side}")
        for name in _METRIC_COLUMNS
        for side, sign in _BOUND_SIGNS.items()
    )
    return (
        quartiles.groupBy("band_group")
        .agg(*bounds)
        .withColumn("token_entropy_high", F.lit(math.inf))
    )


def _compute_metrics(
    texts: pa.Array, repeat_window: int, pieces: bytes, byte_ranks: bytes
) -> pa.StructArray:
    chunks = [
        (texts[chunk_slice], Words.split(texts[chunk_slice]))
        for chunk_slice in text_chunks(texts)
    ]
    merged = pa.concat_arrays(
        [words.distinct for _, words in chunks]
    ).dictionary_encode()
    model = piece_model(pieces)
    encoding = rank_encoding(byte_ranks)
    ids, id_offsets = _tokenize(
        merged.dictionary, functools.partial(model.encode, num_threads=1)
    )
    _, byte_id_offsets = _tokenize(
        merged.dictionary,
        lambda batch: [encoding.encode_ordinary(f" {word}") for word in batch],
    )
    n_ids = np.diff(id_offsets)
    n_byte_ids = np.diff(byte_id_offsets)
    scripts = _detect_scripts(merged.dictionary)
    n_fallbacks = arrays.row_sums(_fallback_flags(pieces)[ids], id_offsets)

    results = []
    splits = np.cumsum([len(words.distinct) for _, words in chunks])
    for (chunk, words), dict_indices in zip(
        chunks, np.split(merged.indices.to_numpy(), splits)
    ):
        counts = _compute_base_counts(chunk, words, repeat_window)
        n_tokens = words.total(n_ids[dict_indices])
        word_indices = words.each(dict_indices)
        entropy = _sum_window_entropy(
            ids[arrays.concat_ranges(id_offsets[word_indices], n_ids[word_indices])],
            n_tokens,
        )
        results.append(
            arrays.to_struct(
                **counts,
                n_tokens=n_tokens,
                chars_per_token=_safe_divide(counts["word_chars"], n_tokens),
                chars_per_byte_token=_safe_divide(
                    counts["word_chars"], words.total(n_byte_ids[dict_indices])
                ),
                byte_fallback_share=_safe_divide(
                    words.total(n_fallbacks[dict_indices]), n_tokens
                ),
                token_entropy=_safe_divide(entropy, n_tokens),
                script=_dominant_script(words, scripts[dict_indices]),
            )
        )
    return pa.concat_arrays(results)


def _compute_base_counts(
    texts: pa.Array, words: Words, repeat_window: int
) -> dict[str, np.ndarray]:
    word_bytes, offsets = arrays.text_bytes(words.distinct)
    lines = split_non_blank_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(arrays.row_sums(_IS_SYMBOL[word_bytes], offsets)),
        "n_dup_lines": lines.counts - lines.distinct_counts(),
        "n_repeat_words": words.repeated_counts(repeat_window),
    }


def _tokenize(
    words: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-word offsets. Encodes in chunks to limit the memory used by Python lists."""
    ids, lengths = [], []
    for chunk_slice in chunks_by_size(np.asarray(pc.binary_length(words)), 100_000):
        encoded = encode(words[chunk_slice].to_pylist())
        ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
        lengths.append(np.fromiter(map(len, encoded), np.int32))
    return np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))


@functools.lru_cache(maxsize=1)
def _fallback_flags(pieces: bytes) -> np.ndarray:
    model = piece_model(pieces)
    return np.array(
        [
            model.is_byte(token_id) or model.is_unknown(token_id)
            for token_id in range(len(model))
        ]
    )


def _sum_window_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Sum the normalized entropy of each text's windows, weighted by window size."""
    n_windows = -(-n_tokens // ENTROPY_WINDOW)
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    sizes = (
        n_tokens[text_indices]
        + arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
    ) // n_windows[text_indices]
    window_token_keys = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | tokens)
    starts = np.flatnonzero(arrays.run_start_mask(window_token_keys))
    counts = np.diff(starts, append=len(window_token_keys))
    redundancy = np.bincount(
        window_token_keys[starts] >> 32,
        counts * np.log2(counts, dtype=np.float32),
        len(sizes),
    )
    return np.bincount(
        text_indices, sizes - redundancy / np.log2(np.maximum(sizes, 2)), len(n_tokens)
    )


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return the 1-based index of the first matching entry in ``SCRIPTS`` for each word, or 0 if none matches."""
    script_ids = np.zeros(len(words), np.int64)
    unmatched = np.arange(len(words))
    for script_id, script in enumerate(SCRIPTS, 1):
        is_match = np.asarray(
            pc.match_substring_regex(words.take(unmatched), rf"\p{{{script}}}")
        )
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    return script_ids


def _dominant_script(words: Words, scripts: np.ndarray) -> pa.Array:
    names = pa.array(["Other", *SCRIPTS])
    weights = words.each(np.asarray(pc.utf8_length(words.distinct)) * (scripts > 0))
    char_counts = np.bincount(
        words.owners * len(names) + words.each(scripts),
        weights,
        len(words.counts) * len(names),
    )
    return names.take(char_counts.reshape(-1, len(names)).argmax(axis=1))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)
