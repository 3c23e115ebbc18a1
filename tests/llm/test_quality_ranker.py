"""Tests for the pairwise quality ranker, evaluated on held-out documents."""

import numpy as np
import pytest

from keyloom.llm import queries
from keyloom.llm.logistic import fit_logistic_regression, sigmoid
from keyloom.llm.quality_ranker import (
    fit_ranker,
    fit_ranker_from_labels,
    sample_preference_pairs,
)
from keyloom.llm.quantiles import quantiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, make_df, read_table_records

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_prose(seed: int, corruption_rate: float) -> str:
    """Generate test prose with the given fraction of words deliberately corrupted."""
    words = split_words(generate_prose(seed, 120))
    return " ".join(
        f"{word.upper()}$$" if (i * 7 % 20) < corruption_rate * 20 else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def graded_ranker(spark):
    rows = [(n, generate_corrupted_prose(n, n % 5 / 5)) for n in range(100)]
    pairs = [(n, n + 1) for n in range(99) if n % 5 < 4]
    edge_case_pairs = [(None, 1), (1, 777), (0, 1)]
    preferences_df = make_df(
        spark, "winner_id bigint, loser_id bigint", pairs + edge_case_pairs
    )
    return fit_ranker(
        make_documents_df(spark, [*rows, rows[0], (None, None)]), preferences_df
    )


def test_learns_full_ranking_from_adjacent_grade_pairs(spark, graded_ranker):
    held_out_df = make_documents_df(
        spark, [(n, generate_corrupted_prose(1000 + n, n % 5 / 5)) for n in range(50)]
    )
    filtered_df = graded_ranker.cut_at(held_out_df, reject_share=0.4).keep_good(
        held_out_df
    )
    assert_rows_equal(filtered_df, held_out_df.filter("doc_id % 5 < 3"))


def test_all_texts_are_scored_and_duplicates_score_equally(spark, graded_ranker):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    rows = [*enumerate(texts), *((None, text) for text in texts[::-1])]
    scored = graded_ranker.score(make_documents_df(spark, rows)).collect()
    assert (
        len(scored) == 2 * len(texts)
        and len({(row.text or "", row.score) for row in scored}) == len(texts) - 1
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 1),
        ([(0, 1), (1, None), (None, 0), (99, 0), (1, 7)], 1),
        ([(0, 0), (1, 0), (1, 1)], 0),
    ],
    ids=["no labels", "none bad", "all bad"],
)
def test_single_class_labels_give_constant_prediction(spark, labels, predicted):
    docs_df = make_documents_df(spark, [(0, "a"), (1, None)])
    assert_rows_equal(
        fit_ranker_from_labels(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        .score(docs_df)
        .select("predicted"),
        [(predicted,)] * 2,
    )


def test_empty_table_returns_no_rows(spark):
    ranker = fit_ranker_from_labels(
        make_documents_df(spark), make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert ranker.score(make_documents_df(spark)).collect() == []


def test_pairs_from_labels_are_bounded_and_distinct(spark):
    pairs = sample_preference_pairs(
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(500)]), max_pairs=100
    ).collect()
    assert len(set(pairs)) == 100 and all(
        (winner % 2, loser % 2) == (1, 0) for winner, loser in pairs
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    feature_diffs = rng.normal(size=(20_000, 3))
    true_weights = np.array([1.5, -1.0, 0.0])
    signed_diffs = (
        feature_diffs
        * np.where(
            rng.random(len(feature_diffs)) < sigmoid(feature_diffs @ true_weights),
            1,
            -1,
        )[:, None]
    )
    assert fit_logistic_regression(
        signed_diffs.dot, signed_diffs.T.dot, 3, penalty=0.01
    ) == pytest.approx(true_weights, abs=0.06)


def test_quantiles_cover_every_group_and_fall_between_values(spark):
    rows = [*(("a", float(n)) for n in range(-4, 6)), ("a", None), *[(None, 2.0)] * 3]
    result_df = quantiles(
        make_df(spark, "g string, v double", rows),
        "v",
        {"low": 0.0, "mid": 0.3, "top": 1.0},
        ["g"],
    )
    assert_rows_equal(result_df, [("a", -4.0, -1.5, 5.0), (None, 2.0, 2.0, 2.0)])


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(sample_dir, "labels")
    }
    result = queries.quality_classifier(spark, sample_dir).collect()
    assert len(result) == len(read_table_records(sample_dir, "documents"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
