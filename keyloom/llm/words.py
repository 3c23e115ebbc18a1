"""Dictionary-encode the words of a chunk of texts, so that per-word work is done once per distinct word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keyloom.llm.arrays import (
    lengths_to_offsets,
    combine,
    window_coverage_mask,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    window_hashes,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode the strings of each list, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )
        return words.only(pc.not_equal(words.distinct, ""))

    def only(self, dictionary_mask: pa.BooleanArray) -> "Words":
        """Keep the words whose entry in ``distinct`` is selected by ``dictionary_mask``."""
        mask = self.each(dictionary_mask)
        return (
            self
            if mask.all()
            else Words(
                self.distinct, self.codes[mask], lengths_to_offsets(mask)[self.bounds]
            )
        )

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each distinct word with its entry in ``replacements``, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        words = Words(encoded.dictionary, self.each(encoded.indices), self.bounds)
        return words.only(pc.not_equal(words.distinct, ""))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    def each(self, dictionary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand one value per distinct word to one value per word occurrence."""
        return np.asarray(dictionary_values).take(self.codes)

    def total(self, dictionary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one integer or boolean per distinct word."""
        return row_sums(self.each(dictionary_values), self.bounds)

    def hashes(self, hash_index: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word. ``hash_index`` (0 or 1) selects one of two independent hashes."""
        return self.each(self._digests[:, hash_index])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct words in each text."""
        pairs = np.sort(self.owners * len(self.distinct) + self.codes)
        return row_sums(run_start_mask(pairs), self.bounds)

    def repeated_counts(self, width: int) -> np.ndarray:
        """Count the words covered by ``width``-word windows repeated within each text, including first occurrences."""
        starts = self.window_starts(width)
        keys = combine(
            window_hashes(self.hashes(), width)[starts],
            self.owners[starts].astype(np.uint64),
        )
        order = np.argsort(keys)
        is_first = run_start_mask(keys[order])
        is_unique = is_first & np.roll(is_first, -1)
        return row_sums(
            window_coverage_mask(starts[order[~is_unique]], width, len(self.codes)),
            self.bounds,
        )

    @cached_property
    def _digests(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8"
        ).reshape(-1, 2)


def split_non_blank_lines(texts: pa.Array) -> Words:
    """Split texts on line feeds and drop blank lines. Each remaining line is encoded unchanged as a single word."""
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    return lines.only(pc.invert(pc.ascii_is_space(lines.distinct)))
