"""Tests for BPE encoding via a distinct-word lookup table, checked against the tokenizers library on full texts."""

import hashlib
import json

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from keyloom.errors import UnsupportedFormatError
from keyloom.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import assert_rows_equal, make_df, get_query_plan, read_table_records

FRAGMENTS = [*" \n\t.,!'sAé1<|≯́  \x1cΣ😀", "<|endoftext|>", "'ll", "the"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(spark, request):
    return bpe.BytePairCodec.load(spark, request.param)


def reference_token_ids(codec: bpe.BytePairCodec, text: str | None) -> list[int]:
    return codec.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_tokenizer(spark, codec):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 30_000),
                *(generate_prose(n, 200) for n in range(30)),
            ]
        ),
        (None, "a"),
        (3, "one"),
    ]
    encoded = bpe.encode(make_documents_df(spark, rows), codec, block_bytes=4000)
    result = bpe.decode(encoded.selectExpr("*", "CAST(ids AS STRING) AS listed"), codec)
    expected_ids = [(doc_id, reference_token_ids(codec, text)) for doc_id, text in rows]
    assert_rows_equal(
        result,
        [
            (n, str(ids), codec.tokenizer.decode(ids, skip_special_tokens=False))
            for n, ids in expected_ids
        ],
    )


@hypothesis.settings(max_examples=500, deadline=None, derandomize=True, database=None)
@hypothesis.given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_word_splitting_preserves_token_ids(codec, texts):
    words = bpe.split_words(pa.array(texts), codec.keeps_space)
    ids_per_word = codec.encode_words(words.distinct).take(words.codes)
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert ids_per_word[start:end].flatten().to_pylist() == reference_token_ids(
            codec, text
        )


def test_byte_level_round_trip_is_lossless(spark):
    codec = bpe.BytePairCodec.load(spark, "byte_bpe_50k.json")
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), codec), codec
    )
    assert_rows_equal(
        decoded, [(n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_decode_skips_invalid_ids_and_preserves_other_columns(spark, codec):
    rows = [
        (1, "h", None),
        (2, None, []),
        (3, "h", [320, None, -1, 999_999, 321]),
        (4, "h", [127, 127, 320]),
    ]
    result = bpe.decode(
        make_df(spark, "id int, head string, ids array<int>", rows), codec
    )
    expected_texts = [
        "",
        "",
        codec.tokenizer.decode([320, 321]),
        codec.tokenizer.decode([127, 127, 320]),
    ]
    assert_rows_equal(
        result, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert "Exchange hashpartitioning" not in get_query_plan(result)


def test_encode_does_not_shuffle_word_positions(spark, codec):
    plan = get_query_plan(bpe.encode(make_documents_df(spark, [(1, "a b")]), codec))
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark), codec), codec).collect() == []
    )


def test_rejects_tokenizer_with_cross_word_merges(spark, tmp_path):
    model = {"type": "BPE", "vocab": {"f": 0, " ": 1, "f ": 2}, "merges": [["f", " "]]}
    (tmp_path / "wide.json").write_text(
        json.dumps({"version": "1.0", "model": model, "decoder": None})
    )
    with pytest.raises(UnsupportedFormatError, match="across words"):
        bpe.BytePairCodec.load(spark, "wide.json", str(tmp_path))


def test_query_returns_token_counts_and_digests(spark, sample_dir):
    codec = bpe.BytePairCodec.load(spark)
    expected = []
    for row in read_table_records(sample_dir, "documents"):
        ids = reference_token_ids(codec, row["text"])
        texts = " ".join(map(str, ids)), codec.tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
