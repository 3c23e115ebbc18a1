"""Allow or block URLs using explicit rules, falling back to a character n-gram model when no rule matches.

Classification is a single projection of built-in expressions, with the model weights as a constant. There is no
shuffle, so even a host with a third of all pages causes no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.expressions import ascii_lower, constant_array
from keyloom.llm.logistic import fit_logistic_regression

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @classmethod
    def parse(cls, verdict: str, name: str) -> "Rule":
        """Parse a rule such as ``example.com/en/``. A bare host matches all its paths."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFeatures:
    """Hashes the distinct n-grams of the host and path, each with boundary markers, to ``2 ** bits`` features."""

    sizes: tuple[int, ...] = (3, 4, 5)
    bits: int = 16

    def of(self, host: Column, path: Column) -> Column:
        parts = {"host": host, "path": F.lower(path)}
        hashed = (
            self._hashed(name, part, size)
            for name, part in parts.items()
            for size in self.sizes
        )
        return F.array_distinct(F.concat(*hashed))

    def _hashed(self, name: str, part: Column, size: int) -> Column:
        # A lookahead finds overlapping matches in linear time, unlike taking a substring at each position.
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), part, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(2**self.bits)),
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model for the probability that a URL should be blocked."""

    features: UrlFeatures
    weights: tuple[float, ...]
    bias: float

    def score(self, host: Column, path: Column) -> Column:
        weights = constant_array(self.weights)
        margin = F.aggregate(
            self.features.of(host, path),
            F.lit(self.bias),
            lambda acc, i: acc + F.get(weights, i),
        )
        return 0.5 + 0.5 * F.tanh(margin / 2)


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path. Without ``://`` both are empty."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def fit_url_model(
    labelled_df: DataFrame,
    *,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 50_000,
    penalty: float = 1.0,
) -> UrlModel:
    """Train on ``url`` and the boolean label ``blocked``, using a sample of up to ``max_examples`` distinct rows.

    Rows with a null are ignored. With no training examples, every score is 0.5.
    """
    distinct_df = (
        labelled_df.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    sample_df = distinct_df.orderBy(F.xxhash64("url"), "url", "blocked").limit(
        max_examples
    )
    bias_index = 2**features.bits
    examples = sample_df.select(
        "blocked",
        F.array_append(features.of(*extract_host_and_path(F.col("url"))), bias_index),
    ).collect()

    feature_indices = np.fromiter(
        chain.from_iterable(indices for _, indices in examples), np.int64
    )
    row_indices = np.repeat(
        np.arange(len(examples)), [len(indices) for _, indices in examples]
    )
    labels = np.array([1.0 if blocked else -1.0 for blocked, _ in examples])
    weights = fit_logistic_regression(
        lambda coefficients: labels
        * np.bincount(row_indices, coefficients[feature_indices], len(labels)),
        lambda example_values: np.bincount(
            feature_indices, (labels * example_values)[row_indices], bias_index + 1
        ),
        bias_index + 1,
        penalty,
    )
    return UrlModel(
        features, tuple(weights[:bias_index].tolist()), float(weights[bias_index])
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that matches the ``url``, the model's ``score`` and the ``verdict``.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, a score above ``threshold`` blocks the URL. A null or malformed URL is scored with an empty host and path.
    Each rule becomes a branch of one expression, so rules are meant for exceptions, not for entire blocklists.
    """
    parsed_df = pages.withColumns(
        dict(zip(("host", "path"), extract_host_and_path(F.col("url"))))
    )
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    matches = (
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    scored_df = parsed_df.withColumns(
        {"rule": best_match[0], "score": model.score(host, path)}
    )
    return scored_df.withColumn(
        "verdict",
        F.coalesce(
            best_match[1], F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
        ),
    )
