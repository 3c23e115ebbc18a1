"""Feature extraction for the quality ranker: text statistics and hashed frequencies of words and word shapes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm import arrays
from keyloom.llm.words import Words, split_non_blank_lines

_SHAPE_BITS = 7
_WORD_BITS = 8
# Piecewise-linear encoding: each statistic in [0, 1] gets one feature per interval, so its effect can be nonlinear.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 1])
_N_STATISTICS = 14

N_FEATURES = _N_STATISTICS * (len(_KNOTS) - 1) + 2**_SHAPE_BITS + 2**_WORD_BITS


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` features in [0, 1] per document, computed over its full text."""
    words = Words.split(texts)
    shapes = words.respelled(_word_shapes(words.distinct))
    ramps = (
        _compute_text_statistics(words, shapes, split_non_blank_lines(texts))[
            :, :, None
        ]
        - _KNOTS[:-1]
    ) / np.diff(_KNOTS)
    feature_blocks = (
        ramps.clip(0, 1).reshape(len(texts), -1),
        _hashed_term_frequencies(shapes, _SHAPE_BITS),
        _hashed_term_frequencies(words, _WORD_BITS),
    )
    return np.hstack(feature_blocks, dtype=np.float32)


def _compute_text_statistics(words: Words, shapes: Words, lines: Words) -> np.ndarray:
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    lengths = np.asarray(pc.utf8_length(words.distinct))
    same_as_previous = ~arrays.run_start_mask(words.codes, words.owners)

    def shape_match_ratio(pattern: str) -> np.ndarray:
        return (
            shapes.total(pc.match_substring_regex(shapes.distinct, pattern)) / n_words
        )

    statistics = {
        "length": np.log1p(words.counts) / 12,
        "word length": words.total(lengths) / n_words / 20,
        "short words": words.total(lengths <= 3) / n_words,
        "line length": np.log1p(words.counts / n_lines) / 8,
        "repeated words": (words.counts - words.distinct_counts()) / n_words,
        "stutter": arrays.row_sums(same_as_previous, words.bounds) / n_words,
        "repeated phrases": words.repeated_counts(4) / n_words,
        "repeated lines": (lines.counts - lines.distinct_counts()) / n_lines,
        "finished lines": lines.total(
            pc.match_substring_regex(lines.distinct, r'[.!?"”。]\s*$')
        )
        / n_lines,
        "no letters": shape_match_ratio("^[^Aa]*$"),
        "capitals": shape_match_ratio("^[^a]*A[^a]*$"),
        "digits": shape_match_ratio("9"),
        "symbols": shape_match_ratio(r"""[^Aa9.,;:!?'"()-]"""),
        "sentence ends": shape_match_ratio(r"[.!?]$"),
    }
    return np.column_stack(list(statistics.values()))


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map uppercase to ``A``, other letters to ``a``, digits to ``9`` and other non-ASCII to ``~``, collapsing runs."""
    code_points, offsets = arrays.code_points(words)
    characters = code_points.view("<U1")
    char_classes = np.select(
        [
            np.strings.isupper(characters),
            np.strings.isalpha(characters),
            np.strings.isdigit(characters),
            code_points > 127,
        ],
        [ord("A"), ord("a"), ord("9"), ord("~")],
        code_points.astype(np.int64),
    ).astype(np.uint8)
    is_run_start = arrays.run_start_mask(
        char_classes, arrays.offsets_to_row_indices(offsets)
    )
    return arrays.to_texts(
        char_classes[is_run_start], arrays.lengths_to_offsets(is_run_start)[offsets]
    )


def _hashed_term_frequencies(words: Words, bits: int) -> np.ndarray:
    """Hash words into ``2 ** bits`` buckets and return the square root of each bucket's relative frequency per text."""
    buckets = (words.hashes() >> np.uint64(64 - bits)).view(np.int64)
    counts = np.bincount(
        (words.owners << bits) + buckets, minlength=len(words.counts) << bits
    )
    return np.sqrt(counts.reshape(-1, 2**bits) / np.maximum(words.counts, 1)[:, None])
