"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

Document a is preferred to document b with probability ``sigmoid(strength(a) - strength(b))``. Strength is linear in
the text features, so the weights are fitted with a logistic loss on feature differences. Pairs only determine a
ranking; the decision threshold is a quantile of the strengths.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import arrays
from keyloom.llm.logistic import fit_logistic_regression
from keyloom.llm.quality_features import N_FEATURES, extract_quality_features
from keyloom.llm.quantiles import quantiles
from keyloom.llm.scratch import filter_by_ids, store
from keyloom.llm.tasks import map_texts, release_memory, repartition_small_input

MAX_PAIRS = 16_000
_PAIRS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class QualityRanker:
    """Fitted model weights and the minimum strength at which a document is classified as good."""

    weights: np.ndarray
    threshold: float = 0.0

    def strength(self, spark: SparkSession) -> Column:
        """Return the strength of each row's ``text``. Null text is treated as empty."""
        weights = self.weights
        return map_texts(
            spark,
            lambda texts: pa.array(
                (extract_quality_features(texts) * weights).sum(axis=1)
            ),
            "double",
        )

    def cut_at(self, documents: DataFrame, reject_share: float) -> "QualityRanker":
        """Return a ranker whose threshold rejects ``reject_share`` of the documents, as closely as ties allow."""
        strengths = repartition_small_input(documents.select("text")).select(
            self.strength(documents.sparkSession).alias("strength")
        )
        return replace(self, threshold=_quantile_threshold(strengths, reject_share))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (probability of outranking a document at the threshold) and ``predicted`` (1 if score >= 0.5)."""
        margin = self.strength(documents.sparkSession) - self.threshold
        scored = repartition_small_input(documents).withColumn(
            "score", 0.5 + 0.5 * F.tanh(margin / 2)
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to documents at or above the threshold, preserving all columns."""
        return repartition_small_input(documents).filter(
            self.strength(documents.sparkSession) >= self.threshold
        )


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` pairs sampled from ``preferences`` (``winner_id``, ``loser_id``).

    Features are computed on the executors and collected for at most ``2 * max_pairs`` documents. Pairs with a null or
    unknown id are ignored, and duplicate pairs count once per occurrence. With no pairs, all strengths are 0.
    """
    spark = documents.sparkSession
    id_columns = ["winner_id", "loser_id"]
    pairs = preferences.select(
        *(F.col(name).cast("bigint") for name in id_columns)
    ).dropna()
    sample = (
        pairs.orderBy(F.xxhash64(*id_columns), *id_columns).limit(max_pairs).toArrow()
    )
    winners, losers = (sample[name].to_numpy() for name in id_columns)

    sampled_ids = spark.createDataFrame(
        pa.table({"doc_id": np.union1d(winners, losers)})
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").join(
        F.broadcast(sampled_ids), "doc_id", "semi"
    )
    repartitioned = texts.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    deduplicated = repartitioned.groupBy("doc_id").agg(F.max("text").alias("text"))
    feature_table = deduplicated.select(
        "doc_id",
        map_texts(spark, _extract_feature_lists, "array<float>").alias("features"),
    ).toArrow()
    feature_table = feature_table.sort_by("doc_id")
    ids, features = feature_table["doc_id"].to_numpy(), arrays.from_lists(
        feature_table["features"]
    )[0].reshape(-1, N_FEATURES)

    is_valid_pair = np.isin(winners, ids) & np.isin(losers, ids)
    winners, losers = np.searchsorted(ids, winners[is_valid_pair]), np.searchsorted(
        ids, losers[is_valid_pair]
    )
    features = features.astype(np.float64)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def apply_transpose(pair_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(winners, pair_values, len(ids))
            - np.bincount(losers, pair_values, len(ids))
        ) @ features

    return QualityRanker(
        fit_logistic_regression(compute_margins, apply_transpose, N_FEATURES, penalty)
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` (good, bad) document pairs from ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Each sampled document is paired with a few from the other class, which avoids a full cross join.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids = (
            labels.filter(F.col("quality") == quality)
            .select(F.col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
        )
        return (
            ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_pairs // _PAIRS_PER_DOCUMENT)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    n_rounds = min(len(good_ids), len(bad_ids), _PAIRS_PER_DOCUMENT)
    shifts, indices = np.divmod(
        np.arange(n_rounds * max(len(good_ids), len(bad_ids))),
        max(len(good_ids), len(bad_ids), 1),
    )
    pairs = {
        "winner_id": good_ids.take(indices, mode="wrap"),
        "loser_id": bad_ids.take(indices + shifts, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker_from_labels(
    documents: DataFrame, labels: DataFrame, *, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on pairs of good and bad documents, and calibrate its threshold on the labels.

    The threshold is the strength quantile of all labelled documents at the fraction labelled bad, so it does not
    depend on how much of the unlabelled corpus is bad. Labels that are null, are not 0 or 1, or match no document are
    ignored; a document with both labels counts as bad. With no bad documents everything passes, and with only bad
    documents nothing does.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = store(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
    )
    ranker = fit_ranker(
        documents, sample_preference_pairs(valid_labels, max_pairs), max_pairs=max_pairs
    )
    release_memory()
    good_fraction = valid_labels.select(
        F.coalesce(F.avg("quality"), F.lit(1.0))
    ).first()[0]
    return ranker.cut_at(
        filter_by_ids(documents.select("doc_id", "text"), valid_labels, "semi"),
        1 - good_fraction,
    )


def _quantile_threshold(strengths: DataFrame, reject_share: float) -> float:
    if not 0 < reject_share < 1:
        return math.inf if reject_share >= 1 else -math.inf
    threshold = quantiles(strengths, "strength", {"cut": reject_share}).first().cut
    return -math.inf if threshold is None else threshold


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return arrays.to_lists(
        extract_quality_features(texts).ravel(), np.arange(len(texts) + 1) * N_FEATURES
    )
