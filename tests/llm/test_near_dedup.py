"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import arrays, near_dedup, queries
from keyloom.llm.components import connected_components
from keyloom.llm.minhash import Similarity
from keyloom.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from keyloom.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    split_words,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    read_table_records,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force_dedup(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in rows}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(shingle_sets.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(hashes), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, hashes in shingle_sets.items()
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_groups_match_brute_force_with_small_tiles(spark):
    base = generate_prose(1, 150)
    boilerplate = generate_prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ONE", "É é", "é É", "a b c d", "a b c d e", "a  B\nc d"),
        *(generate_prose(3, 40_000), generate_prose(3, 40_000) + " end"),
        *(
            make_numbered_words("at", 0, 16),
            make_numbered_words("at", 0, 13),
            make_numbered_words("below", 0, 104),
            make_numbered_words("below", 0, 78),
        ),
        *(make_numbered_words("chain", 10 * n, 10 * n + 100) for n in range(40)),
        *(apply_random_edits(base, n % 6, n) for n in range(200)),
        *(f"{boilerplate} {generate_prose(100 + n, 5 + n % 12)}" for n in range(150)),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        group_near_duplicates(make_documents_df(spark, rows), tile_shingles=2000),
        brute_force_dedup(rows),
    )


def test_shared_boilerplate_does_not_inflate_tiles_or_drop_edges(spark, monkeypatch):
    boilerplate = make_numbered_words("common", 0, 70)
    tile_row_counts = []
    original_fn = near_dedup._remaining_tiles

    def spy_remaining_tiles(members, buckets):
        tile_row_counts.append(original_fn(members, buckets).count())
        return original_fn(members, buckets)

    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    # The last twelve documents are almost entirely boilerplate, so they collide only in hot LSH buckets.
    rows = [
        (
            n,
            f"{boilerplate} {make_numbered_words(f'own{n}w', 0, 30 if n < 600 else n - 599)}",
        )
        for n in range(612)
    ]
    assert_rows_equal(
        group_near_duplicates(make_documents_df(spark, rows), tile_shingles=200),
        brute_force_dedup(rows),
    )
    assert tile_row_counts[0] < 20 * len(rows)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    expected_rows = [
        (1, text),
        (1, text),
        (None, text),
        (4, None),
        (5, None),
        (6, generate_prose(2, 200)),
    ]
    documents_df = make_documents_df(
        spark,
        [*expected_rows, (2, text + " more"), (3, text.upper()), (3, text.upper())],
    )
    result = drop_near_duplicates(documents_df.select(*reversed(documents_df.columns)))
    assert result.columns == documents_df.columns[::-1]
    assert_rows_equal(
        result.select(*documents_df.columns), make_documents_df(spark, expected_rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "a"), (2, "b")]],
    ids=["empty", "no text", "no candidates"],
)
def test_handles_inputs_without_near_duplicates(spark, rows):
    assert_rows_equal(
        group_near_duplicates(make_documents_df(spark, rows)), brute_force_dedup(rows)
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config, n_pairs = Similarity(), 400

    def count_retained_pairs(n_shared: int) -> int:
        texts = [
            make_numbered_words(f"p{pair}w", 0, count + 4)
            for count in (100, n_shared)
            for pair in range(n_pairs)
        ]
        bands = arrays.from_lists(config.sign(pa.array(texts)).field("bands"))[
            0
        ].reshape(len(texts), -1)
        hash_matches = bands.view("<u2")[:n_pairs] == bands.view("<u2")[n_pairs:]
        assert hash_matches.mean() == pytest.approx(n_shared / 100, abs=0.01)
        assert (
            hash_matches.mean(axis=1).var()
            < 1.3 * n_shared * (100 - n_shared) / 100**2 / config.n_hashes
        )
        return len(
            config.prune(bands, np.arange(n_pairs), np.arange(n_pairs) + n_pairs)[0]
        )

    assert count_retained_pairs(75) == n_pairs
    assert count_retained_pairs(30) == 0


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(1000, 3000)),
        (7000, 7000),
        (8000, 8001),
        (8001, 8000),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with settings(spark, LARGE_TABLE_SETTINGS):
        result = connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, (9000, None)])
        )
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    result = queries.near_dedup(spark, sample_dir)
    assert_rows_equal(result, brute_force_dedup(rows))
    assert_matches_sql(result, sample_dir, queries.NEAR_DEDUP_SQL)
