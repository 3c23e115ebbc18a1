"""Tests for the quality rules against a pure Python reference and direct tokenizer calls."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.quality_rules import (
    fit_metric_bounds,
    apply_quality_rules,
    compute_document_metrics,
)
from keyloom.llm.vocabularies import piece_model, rank_encoding, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, read_table_records

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HANGUL = "가 나 다 라 뷁 똠 쀍 한 글".split()


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_counts_for_edge_case_rows(spark):
    repeated_phrase = " ".join(split_words(generate_prose(1, 15)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n \n \na \n\na\r\n<#*>|$%&",
        f"{repeated_phrase} {repeated_phrase} {generate_prose(2, 70)}",
        generate_prose(3, 150_000),
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "one")]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select(*BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").collect() == []


def test_metrics_match_tokenizer_output(spark):
    model = piece_model(read_vocabulary(spark, "piece_bpe_32k.model"))
    encoding = rank_encoding(read_vocabulary(spark, "byte_bpe_multi_50k.tiktoken"))
    texts = [
        generate_prose(1, 25),
        generate_prose(2, 8, HANGUL),
        "Привет, мир 123",
        "1 2 3",
        None,
    ]
    metrics = sorted(
        compute_document_metrics(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.script for row in metrics] == [
        "Latin",
        "Hangul",
        "Cyrillic",
        "Other",
        "Other",
    ]
    assert metrics.pop().chars_per_token is None and metrics[1].byte_fallback_share > 0
    for row, text in zip(metrics, texts):
        token_ids = model.encode(" ".join(split_words(text)))
        entropy = -sum(
            n / len(token_ids) * math.log2(n / len(token_ids))
            for n in Counter(token_ids).values()
        )
        assert row.chars_per_token == pytest.approx(row.word_chars / len(token_ids))
        assert row.byte_fallback_share == pytest.approx(
            sum(map(model.is_byte, token_ids)) / len(token_ids)
        )
        assert row.token_entropy == pytest.approx(entropy / math.log2(len(token_ids)))
        assert row.chars_per_byte_token == row.word_chars / len(
            encoding.encode_ordinary(" " + " ".join(split_words(text)))
        )


def test_metric_bounds_are_per_script_or_language(spark):
    rng = random.Random(0)
    clean_texts = [generate_prose(n, 40 + 30 * n) for n in range(30)] + [
        generate_prose(n, 200, HANGUL) for n in range(10)
    ]
    # Synthetic corrupted texts: base64-like data, mojibake and a few words repeated in random order.
    corrupted_texts = [
        " ".join(
            "".join(rng.choices("AbCdEfGhXyZq0123456789+/", k=12)) for _ in range(100)
        ),
        generate_prose(1, 100, HANGUL).encode().decode("latin-1").replace("\x85", ""),
        " ".join(rng.choices(["buy", "now", "the", "a", "to", "it"], k=300)),
    ]
    docs_df = make_documents_df(spark, enumerate(clean_texts + corrupted_texts))
    rejected_df = apply_quality_rules(docs_df).filter("NOT kept")
    assert_rows_equal(
        rejected_df.select("doc_id", "base_failed"), [(n, False) for n in (40, 41, 42)]
    )

    labelled_df = docs_df.filter("doc_id < 40").withColumn(
        "lang", F.when(F.col("doc_id") < 35, "xx")
    )
    bounds = fit_metric_bounds(
        compute_document_metrics(labelled_df.filter("doc_id < 30"))
    )
    assert_rows_equal(
        apply_quality_rules(labelled_df, bands=bounds)
        .filter("NOT kept")
        .select("doc_id"),
        zip(range(30, 35)),
    )


def test_empty_table_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark)).collect() == []


def test_query_matches_reference_counts_and_filters_low_quality_documents(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    assert result_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    expected = [
        expected_base_counts(row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    assert_rows_equal(result_df.select(*BASE_COLUMNS), expected)
    labelled_df = result_df.filter("n_words >= 20").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.2
