"""Tests for language identification, evaluated on held-out texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import queries
from keyloom.llm.ftrl import Ftrl, fit_temperature, softmax
from keyloom.llm.language_id import Ngrams, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_rows_equal, make_df, read_table_records

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ung ka tz ü lo ber".split(),
    "cc": "да но ки ро вет".split(),
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(n, 5 + n, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(10 if lang == "cc" else 150)
    ]
    edge_case_rows = [
        (None, "no label"),
        ("zz", None),
        ("zz", "123"),
        *[("aa", generate_prose(0, 30))] * 500,
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows), max_examples=150
    )


def test_classifies_unseen_texts_including_rare_language(spark, model):
    labels = [lang for lang in SYLLABLES_BY_LANGUAGE for _ in range(30)]
    texts = [
        generate_prose(1000 + n, 12, SYLLABLES_BY_LANGUAGE[lang])
        for n, lang in enumerate(labels)
    ]
    predictions = model.predict(make_documents_df(spark, enumerate(texts)))
    assert model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert_rows_equal(
        predictions.filter("score > 0.5").select("doc_id", "lang_pred"),
        enumerate(labels),
    )


def test_predict_uses_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    long_text = (
        generate_prose(1, 2000)
        + " "
        + generate_prose(2, 100_000, SYLLABLES_BY_LANGUAGE["bb"])
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "12 + 3 = 15 ́"),
        (3, "one"),
        (99, long_text),
    ]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert len(predictions) == len(rows) and [
        row.lang_pred for row in predictions if row.doc_id == 99
    ] == ["bb"]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES_BY_LANGUAGE and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("aa", "ka lo")], ("aa", 1.0))],
    ids=["none", "one"],
)
def test_fits_with_zero_or_one_training_example(spark, rows, expected):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert_rows_equal(
        model.predict(make_documents_df(spark, [(1, "text")])).select(
            "lang_pred", "score"
        ),
        [expected],
    )
    assert model.predict(make_documents_df(spark)).collect() == []


def test_ngram_counts_match_reference():
    texts = ["Abab, ab  AB!", "", "éa Éa", generate_prose(1, 30)]
    _, counts, offsets = Ngrams(bits=30).count(pa.array(texts + texts))
    for text, row_start, row_end in zip(texts, offsets, offsets[1:]):
        normalized = re.sub(r"[\W\d]", " ", f" {text.lower()} ")
        ngrams = Counter(
            normalized[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts[row_start:row_end]) == sorted(
            count for ngram, count in ngrams.items() if ngram.strip()
        )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    examples = [
        (np.array([label, 3 + rng.integers(500)]), np.array([1, 0.1], np.float32))
        for label in labels
    ]
    weights = Ftrl(l1=0.1).fit(examples, labels, 503, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert (
        (weights[3:] == 0).mean()
        > 0.95
        > (Ftrl(l1=0).fit(examples, labels, 503, 3)[3:] == 0).mean()
    )


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 4)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(sample_dir, "documents")
    }
    result = queries.language_id(spark, sample_dir).collect()
    held_out = [row for row in result if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(result) == len(labels) and accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
