"""Approximate matching of word sequences by edit distance, using CGK embeddings and locality-sensitive hashing (LSH).

The random walk of Chakraborty, Goldenberg and Koucký (STOC 2016) emits the symbol at a pointer, then advances the
pointer by a random bit that depends on the step and the symbol. Walks over two similar sequences resynchronize after
each edit, so a small edit distance becomes a small Hamming distance. Hashing a few sampled positions of the embedding
then makes similar sequences collide, as in Zhang and Zhang's EmbedJoin (KDD 2017).
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SAMPLED_POSITIONS = 3
_MIN_SAMPLERS = 16
_MIN_TRIALS = 400
_SEED = 20160619
_INSERT, _DELETE = 0, 1


@dataclass(frozen=True)
class Walk:
    """A CGK embedding for fixed-size windows, together with the LSH functions that sample it."""

    coins: np.ndarray
    positions: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, size: int, walk_index: int) -> "Walk":
        """Generate a seeded walk of ``2 * size`` steps, since the pointer advances every other step on average."""
        random = np.random.default_rng([_SEED, size, walk_index])
        shape = (_SAMPLED_POSITIONS, max(size, _MIN_SAMPLERS))
        random_odd = functools.partial(_random_odd_integers, random)
        return cls(
            random_odd(2 * size),
            random.integers(2 * size, size=shape),
            random_odd((*shape, 1)),
        )

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows at ``starts``, one per column, padding with 0 past the end of each window."""
        pointers = starts.copy()
        ends = starts + len(self.coins) // 2
        embeddings = np.empty((len(self.coins), len(starts)), np.uint64)
        for row, step_multiplier in zip(embeddings, self.coins):
            symbols.take(pointers, mode="clip", out=row)
            row *= pointers < ends
            pointers += (row * step_multiplier).view(np.int64) < 0
        return embeddings

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one row per hash function and one column per window."""
        embeddings = self.embed(symbols, starts)
        return sum(
            embeddings[positions] * factors
            for positions, factors in zip(self.positions, self.multipliers)
        )


@functools.cache
def walks_for(size: int, edits: int, recall: float) -> tuple[Walk, ...]:
    """Return enough walks to reach the target ``recall`` on copies of a window that have ``edits`` random edits.

    The embedding's worst-case distortion far exceeds its typical distortion, so the count is found by simulation.
    """
    random = np.random.default_rng([_SEED, size, edits])
    n_trials = max(_MIN_TRIALS, math.ceil(10 / (1 - recall)))
    originals = _random_odd_integers(random, (n_trials, size + edits))
    edited = np.array(
        [_apply_random_edits(random, row, size, edits) for row in originals], np.uint64
    )
    originals, missed, walks = (
        originals[:, :size].ravel(),
        np.arange(n_trials) * size,
        [],
    )
    # Target half the allowed miss rate to leave a margin for sampling error.
    while len(missed) > n_trials * (1 - recall) / 2:
        walks.append(walk := Walk.draw(size, len(walks)))
        missed = missed[
            (walk.keys(originals, missed) != walk.keys(edited.ravel(), missed)).all(
                axis=0
            )
        ]
    return tuple(walks)


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span."""
    distances = _edit_distances_by_end(pattern, text, free_start=True)
    return min(distances), distances.index(min(distances))


def find_match_start(pattern: Sequence[int], text: Sequence[int], distance: int) -> int:
    """Return the start index of the longest suffix of ``text`` at the given edit distance from ``pattern``."""
    return _edit_distances_by_end(pattern[::-1], text[::-1], free_start=False)[
        ::-1
    ].index(distance)


def _edit_distances_by_end(
    pattern: Sequence[int], text: Sequence[int], free_start: bool
) -> list[int]:
    """Compute the last row of the edit distance matrix with Myers' bit-parallel algorithm (JACM 1999)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        )
        horiz_pos = horiz_pos << 1 | (not free_start)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & mask
        vert_neg = diag_zero & horiz_pos & mask
    return distances


def _random_odd_integers(
    random: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return random.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


def _apply_random_edits(
    random: np.random.Generator, symbols: np.ndarray, size: int, edits: int
) -> list[int]:
    """Apply random insertions, deletions and substitutions to the first ``size`` symbols, then truncate to ``size``."""
    edited = symbols.tolist()
    positions = random.integers(size, size=edits)
    edit_types = random.integers(3, size=edits)
    for position, edit_type, symbol in zip(
        positions, edit_types, _random_odd_integers(random, edits)
    ):
        edited[position : position + (edit_type != _INSERT)] = (
            [] if edit_type == _DELETE else [int(symbol)]
        )
    return edited[:size]
