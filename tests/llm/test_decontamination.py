"""Tests for benchmark decontamination, checked against a dynamic-programming edit distance."""

import random

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from keyloom.llm import cgk, queries
from keyloom.llm.decontamination import ItemIndex, decontaminate, mark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, make_df, get_query_plan, read_table_records

BENCHMARK_ITEMS = [
    (n, generate_prose(500 + n, length))
    for n, length in enumerate([9, 15, 16, 23, 31, 40, 57, 120])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


def normalize_words(text: str | None) -> list[str]:
    return [
        normalized
        for word in split_words(text)
        if (normalized := "".join(filter(str.isalnum, word.lower())))
    ]


def edit_distances(pattern: list, text: list, free_start: bool = True) -> list[int]:
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, end = cgk.find_best_match(pattern, text)
    assert distance == min(edit_distances(pattern, text))
    assert (
        edit_distances(
            pattern,
            text[cgk.find_match_start(pattern, text[:end], distance) : end],
            False,
        )[-1]
        == distance
    )


@pytest.mark.parametrize(
    "item_bytes_per_pass", [10**6, 900], ids=["one pass", "several passes"]
)
def test_meets_recall_target_without_false_positives(spark, item_bytes_per_pass):
    rows, expected = [], {}
    for doc_id in range(400):
        item_id, item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        edited_item = apply_random_edits(item, len(split_words(item)) // 5, doc_id)
        text = f"{generate_prose(doc_id, doc_id % 30)} {edited_item} {generate_prose(-doc_id, doc_id % 7)}"
        rows.append((doc_id, text))
        expected[doc_id, item_id] = min(
            edit_distances(normalize_words(item), normalize_words(text))
        )
    rows += [(1000 + n, generate_prose(2000 + n, 300)) for n in range(50)]
    marked = mark_contamination(
        make_documents_df(spark, rows),
        benchmark(spark),
        item_bytes_per_pass=item_bytes_per_pass,
    )
    actual = {}
    for row in marked.collect():
        for match in row.matches:
            actual[row.doc_id, match.item_id] = match.edits
            passage = normalize_words(row.text)[match.first_word :][: match.n_words]
            assert (
                edit_distances(
                    normalize_words(dict(BENCHMARK_ITEMS)[match.item_id]),
                    passage,
                    False,
                )[-1]
                == match.edits
            )
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)


def test_finds_items_of_varying_length_among_frequent_words():
    rng = random.Random(0)

    def generate_zipf_text(n_words: int) -> str:
        return " ".join(
            rng.choices(
                [f"w{rank}" for rank in range(200)],
                [1 / n for n in range(1, 201)],
                k=n_words,
            )
        )

    items = [generate_zipf_text(length) for length in range(1, 31)]
    edited_items = [
        apply_random_edits(item, len(split_words(item)) // 5, n)
        for n, item in enumerate(items * 4)
    ]
    texts = [
        f"{generate_zipf_text(n % 4)} {edited} {generate_zipf_text(n % 3)}"
        for n, edited in enumerate(edited_items)
    ]
    index = ItemIndex.build(
        pa.table({"item_id": range(len(items)), "text": items}), 0.2, 0.99
    )
    results = index.search(pa.array(texts)).to_pylist()
    actual = {
        (n, match["item_id"], match["edits"])
        for n, matches in enumerate(results)
        for match in matches
    }
    expected = {
        (n, item_id, edits)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min(edit_distances(split_words(item), split_words(text))))
        <= len(split_words(item)) // 5
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected)
    assert all(edits for _, _, edits in expected - actual)


def test_matching_ignores_case_punctuation_and_position_but_enforces_edit_limit(spark):
    item = BENCHMARK_ITEMS[5][1]
    halves = " ".join(split_words(item)[:20]), " ".join(split_words(item)[20:])
    over_edit_limit = " ".join(
        f"other{n}" if n % 4 == 0 else word for n, word in enumerate(split_words(item))
    )
    texts = [
        "!!\n".join(split_words(item.upper())),
        generate_prose(1, 100_000) + " " + item,
        *halves,
        over_edit_limit,
    ]
    marked = mark_contamination(
        make_documents_df(spark, enumerate(texts)).coalesce(1), benchmark(spark)
    )
    assert_rows_equal(
        marked.selectExpr("doc_id", "size(matches)"),
        [(0, 1), (1, 1), (2, 0), (3, 0), (4, 0)],
    )


def test_preserves_clean_rows_without_shuffle(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    documents_df = make_documents_df(
        spark, [*clean_rows, (3, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[1][1])]
    )
    result = decontaminate(
        documents_df,
        benchmark(
            spark,
            [
                *BENCHMARK_ITEMS,
                *BENCHMARK_ITEMS,
                (None, BENCHMARK_ITEMS[0][1]),
                (90, None),
                (91, "?!"),
            ],
        ),
    )
    assert result.columns == documents_df.columns and "Exchange" not in get_query_plan(
        result
    )
    assert_rows_equal(result, make_documents_df(spark, clean_rows))


def test_handles_empty_inputs(spark):
    assert decontaminate(make_documents_df(spark), benchmark(spark)).collect() == []
    assert decontaminate(
        make_documents_df(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_finds_all_exact_matches_and_enforces_edit_limit(spark, sample_dir):
    items = {
        row["item_id"]: normalize_words(row["text"])
        for row in read_table_records(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_words(row["text"])
        for row in read_table_records(sample_dir, "documents")
    }
    result = queries.benchmark_decontamination(spark, sample_dir).collect()
    assert len(result) == len(texts) and any(row.contaminated for row in result)
    for row in result:
        doc_text = " ".join(texts[row.doc_id])
        assert {n for n, item in items.items() if " ".join(item) in doc_text} <= {
            match.item_id for match in row.matches
        }
        for match in row.matches:
            item = items[match.item_id]
            assert (
                match.edits
                == min(edit_distances(item, texts[row.doc_id]))
                <= len(item) / 5
            )
