"""Shingle sets, MinHash signatures, and signature-based Bayesian pruning of candidate pairs."""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from keyloom.llm import arrays
from keyloom.llm.words import Words

Counts = TypeVar("Counts", np.ndarray, Column)

# Four 16-bit MinHash values pack into one bigint, which is both the band's key and its part of the signature.
HASHES_PER_BAND = 4
HASHES_PER_BATCH = 32
_SEED = 19970611


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria and the allowed false negative rate for a pair exactly at the threshold.

    ``miss_probability`` is split evenly between banding and pruning. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and miss_probability must lie between 0 and 1"
            )

    @functools.cached_property
    def n_hashes(self) -> int:
        """The signature length: enough bands for a pair at the threshold to share one, rounded up to whole batches."""
        n_bands = math.log(self.miss_probability / 2) / math.log1p(
            -(self.threshold**HASHES_PER_BAND)
        )
        return (
            math.ceil(n_bands * HASHES_PER_BAND / HASHES_PER_BATCH) * HASHES_PER_BATCH
        )

    @functools.cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior and m matches out of n, the posterior similarity is Beta(m + 1, n - m + 1). Its mass
        above t equals the Binomial(n + 1, t) CDF at m (Satuluri and Parthasarathy, 2012).
        """
        sample_sizes = range(HASHES_PER_BATCH, self.n_hashes + 1, HASHES_PER_BATCH)
        # A pair at the threshold is pruned at most 1 / (1 - t) times as often as the posterior predicts.
        epsilon = self.miss_probability / 2 / len(sample_sizes) * (1 - self.threshold)
        return [
            sum(
                cdf < epsilon
                for cdf in accumulate(_binomial_pmf(n + 1, self.threshold))
            )
            for n in sample_sizes
        ]

    def reaches(self, numerator: Counts, denominator: Counts) -> Counts:
        """Check whether ``numerator / denominator`` is at least the threshold, using integer arithmetic."""
        ratio = _to_fraction(self.threshold)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, after ASCII lowercasing, and their row offsets.

        A text shorter than a shingle yields a single shingle of all its words. A text with no words yields none.
        """
        words = Words.split(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(words.counts + padding)[:-1], counts
        )
        shingles = arrays.window_hashes(hashes, self.shingle_words)[starts]
        offsets = arrays.lengths_to_offsets(counts)
        for row_shingles in np.split(shingles, offsets[1:-1]):
            row_shingles.sort()
        is_first = arrays.run_start_mask(
            shingles, arrays.offsets_to_row_indices(offsets)
        )
        return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]

    def list_shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as one list of bigints per text."""
        shingles, offsets = self.shingle_sets(texts)
        return arrays.to_lists(shingles.view(np.int64), offsets)

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and signature (one bigint per band)."""
        shingles, offsets = self.shingle_sets(texts)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        minhashes = np.zeros((len(texts), self.n_hashes), "<u2")
        for i, multiplier in enumerate(_hash_multipliers(self.n_hashes)):
            minhashes[has_shingles, i] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            ) * multiplier >> np.uint32(16)
        digests = np.zeros((len(texts), 2), "<u8")
        for lane, values in enumerate(
            (shingles, arrays.combine(shingles, np.uint64(_SEED)))
        ):
            digests[has_shingles, lane] = np.add.reduceat(values, starts)
        bands = minhashes.view("<i8")
        return arrays.to_struct(
            n_shingles=np.diff(offsets),
            digest=pa.array([row.tobytes() for row in digests], pa.binary()),
            bands=arrays.to_lists(
                bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]
            ),
        )

    def prune(
        self, bands: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare row pairs of ``bands`` batch by batch, dropping those almost certainly below the threshold."""
        hashes = bands.view("<u2")
        matches = np.zeros(len(left), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            batch = np.ascontiguousarray(
                hashes[:, i * HASHES_PER_BATCH :][:, :HASHES_PER_BATCH]
            )
            is_equal = batch.take(left, axis=0) == batch.take(right, axis=0)
            matches += sum(np.bitwise_count(is_equal.view(np.uint64)).T)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            if not len(left):
                break
        return left, right


@functools.cache
def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


@functools.cache
def _hash_multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(_SEED).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def _binomial_pmf(trials: int, p: float) -> list[float]:
    """Return the binomial probability of each success count from 0 to ``trials``."""
    return [
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(p)
            + (trials - k) * math.log1p(-p)
        )
        for k in range(trials + 1)
    ]
