"""Identify the language of a text from the TF-IDF weights of its character n-grams.

Document frequencies are computed over all labelled documents. The classifier is trained on a size-limited sample
balanced across languages, and its confidence is calibrated on a held-out split of that sample.
"""

import functools
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.llm import arrays
from keyloom.llm.ftrl import Ftrl, fit_temperature, softmax
from keyloom.llm.tasks import (
    map_batches,
    map_texts,
    repartition_small_input,
    text_chunks,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one float per language and active feature.
MAX_LANGUAGES = 256
_CALIBRATION_STRIDE = 5
# Odd multipliers from MurmurHash3.
_HASH_MULTIPLIERS = np.uint32(0xCC9E2D51), np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of length 1 to ``longest``, hashed to ``2 ** bits`` features. Non-letters count as spaces."""

    longest: int = 3
    bits: int = 18

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the n-grams in each full text. Return feature indices, counts and row offsets in CSR layout."""
        code_points, offsets = arrays.code_points(
            pc.binary_join_element_wise("", texts, "", " ")
        )
        letters = _case_fold_table().take(code_points)
        # Sorting dominates the runtime and is twice as fast when the row and feature indices fit in 32 bits together.
        key_type = np.uint32 if len(texts) << self.bits <= 2**32 else np.uint64
        row_keys = np.repeat(
            np.arange(len(texts), dtype=key_type) << self.bits, np.diff(offsets)
        )
        hashes = np.ones(len(letters) + 1, np.uint32)
        has_letter = np.zeros(len(letters) + 1, bool)
        keys, is_letter = [], letters != 0
        for shift in range(self.longest):
            hashes = (
                hashes[:-1] * _HASH_MULTIPLIERS[0] + letters[shift:]
            ) * _HASH_MULTIPLIERS[1]
            hashes ^= hashes >> 15
            start_row_keys = row_keys[: len(hashes)]
            has_letter = has_letter[:-1] | is_letter[shift:]
            keys.append(
                (start_row_keys | hashes >> (32 - self.bits))[
                    (start_row_keys == row_keys[shift:]) & has_letter
                ]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        unique_keys = keys[run_starts]
        features = (unique_keys & (2**self.bits - 1)).astype(np.int32)
        counts = np.diff(run_starts, append=len(keys))
        return (
            features,
            counts,
            np.searchsorted(unique_keys >> self.bits, np.arange(len(offsets))),
        )

    def tf_idf(
        self, texts: pa.Array, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``count``, but return L2-normalized ``(1 + log count) * idf`` values instead of counts."""
        features, counts, offsets = self.count(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        norms = np.sqrt(
            np.bincount(arrays.offsets_to_row_indices(offsets), values**2, len(texts))
        )
        return (
            features,
            values / np.repeat(norms.astype(np.float32), np.diff(offsets)),
            offsets,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier.

    ``weights[rows[feature]]`` holds one weight per language. Features with no non-zero weight share one row of zeros.
    """

    languages: tuple[str, ...]
    ngrams: Ngrams
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability, ``score``, using only the ``text`` column.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first.
        """
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        prediction = map_texts(
            spark,
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred string, score double",
        )
        return with_struct_fields(repartition_small_input(documents), prediction)

    def classify(self, texts: pa.Array) -> pa.StructArray:
        probabilities = softmax(
            self.logits(*self.ngrams.tf_idf(texts, self.idf)) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages or [UNDETERMINED]).take(
            probabilities.argmax(axis=1)
        )
        return arrays.to_struct(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=probabilities.max(axis=1)
            * np.asarray(has_letter)
            * bool(self.languages),
        )

    def logits(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        weight_rows = self.rows[features]
        logits = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        for i, span in enumerate(map(slice, offsets[:-1], offsets[1:])):
            logits[i] = values[span] @ self.weights.take(weight_rows[span], axis=0)
        return logits


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 4000,
    ngrams: Ngrams = Ngrams(),
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    The sample is deduplicated and holds at most ``max_examples`` texts. Raises ``KeyloomError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # Count distinct hashes to avoid shuffling the full texts.
    text_hashes = labelled.select("lang", F.xxhash64("text").alias("draw"))
    lang_counts = dict(
        text_hashes.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise KeyloomError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel(
            (),
            ngrams,
            np.ones(2**ngrams.bits),
            np.zeros(2**ngrams.bits, np.int32),
            np.zeros((1, 1)),
        )

    idf = _compute_idf(labelled, ngrams)
    sample = _stratified_sample(labelled, lang_counts, max_examples, ngrams, idf)
    languages = tuple(sorted(lang_counts))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    # The sample is sorted by language, and the first texts of each language go to the training split.
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % _CALIBRATION_STRIDE == 0

    features, values, offsets = _to_sparse_vectors(sample.filter(~is_holdout))
    seen_features = np.flatnonzero(np.bincount(features, minlength=1))
    weight_rows = np.zeros(2**ngrams.bits, np.int32)
    weight_rows[seen_features] = np.arange(len(seen_features))
    examples = [
        (weight_rows[features[span]], values[span])
        for span in map(slice, offsets[:-1], offsets[1:])
    ]
    weights = optimizer.fit(
        examples, labels[~is_holdout], len(seen_features), len(languages)
    )

    is_active = weights.any(axis=1)
    weight_rows[seen_features] = np.cumsum(is_active) * is_active
    model = LanguageModel(
        languages, ngrams, idf, weight_rows, np.insert(weights[is_active], 0, 0, axis=0)
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(*_to_sparse_vectors(sample.filter(is_holdout))),
            labels[is_holdout],
        ),
    )


def _compute_idf(labelled: DataFrame, ngrams: Ngrams) -> np.ndarray:
    """Compute each feature's smoothed IDF. Tasks pre-aggregate locally, with the document count in the last counter."""
    n_features = 2**ngrams.bits

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            totals[-1] += len(batch)
            for chunk in text_chunks(batch["text"]):
                np.add.at(totals, ngrams.count(batch["text"][chunk])[0], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = map_batches(
        repartition_small_input(labelled.select("text")),
        count_doc_frequencies,
        "feature bigint, n bigint",
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.bincount(
        total_counts["feature"].to_numpy(), total_counts["n"].to_numpy(), n_features + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _stratified_sample(
    labelled: DataFrame,
    lang_counts: dict[str, int],
    max_examples: int,
    ngrams: Ngrams,
    idf: np.ndarray,
) -> pa.Table:
    """Sample texts by hash, roughly balanced across languages, and return ``lang``, ``features`` and ``values``."""

    def vectorize(texts: pa.Array) -> pa.StructArray:
        features, values, offsets = ngrams.tf_idf(texts, idf)
        return arrays.to_struct(
            features=arrays.to_lists(features, offsets),
            values=arrays.to_lists(values, offsets),
        )

    fractions = [
        max_examples / len(lang_counts) / count for count in lang_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sampled = (
        labelled.withColumn("draw", (F.xxhash64("text") / 2.0**64 + 0.5) / fraction)
        .filter("draw <= 1")
        .distinct()
    )
    vector = map_texts(
        labelled.sparkSession, vectorize, "features array<int>, values array<float>"
    )
    vectors = (
        with_struct_fields(sampled, vector)
        .drop("text")
        .orderBy("draw", "lang")
        .limit(max_examples)
    )
    return vectors.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _to_sparse_vectors(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return arrays.from_lists(sample["features"])[0], *arrays.from_lists(
        sample["values"]
    )


@functools.cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )
