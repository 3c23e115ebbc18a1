"""Stage-by-stage tests for the corpus pipeline. The injected texts and email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from keyloom.llm.bpe import BytePairCodec
from keyloom.llm.scratch import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    split_words,
)
from tests.support import to_multiset

BENCHMARK_ITEM = generate_prose(9000, 30)


def write_tables(
    tables_dir, texts: dict[int, str | None], labels: dict[int, int]
) -> str:
    def write_table(name: str, **columns: tuple) -> None:
        arrays = {key: pa.array(*column) for key, column in columns.items()}
        pq.write_table(pa.table(arrays), tables_dir / f"{name}.parquet")

    write_table(
        "documents",
        doc_id=(list(texts), pa.int64()),
        text=(list(texts.values()), pa.string()),
    )
    write_table(
        "labels",
        doc_id=(list(labels), pa.int64()),
        quality=(list(labels.values()), pa.int32()),
    )
    write_table(
        "benchmark", item_id=([1], pa.int64()), text=([BENCHMARK_ITEM], pa.string())
    )
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        n: (
            generate_prose(n, 150)
            if n < 60
            else "### ".join(split_words(generate_prose(n, 150)))
        )
        for n in range(80)
    }
    tables_dir = write_tables(tmp_path, texts, {n: int(n < 60) for n in texts})
    injected_texts = {
        100: texts[1],
        101: texts[2] + " Ka lo.",
        102: f"{generate_prose(102, 150)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}",
    }
    docs_df = make_documents_df(
        spark,
        [
            *texts.items(),
            *injected_texts.items(),
            (103, f"{generate_prose(103, 150)} Mail jo@mail.test now."),
        ],
    )
    docs_df = docs_df.selectExpr("*", "0L AS n_chars")

    expected_dropped_ids = {
        "quality_classifier": set(range(60, 80)),
        "near_dedup": {100, 101},
        "decontamination": {102},
    }
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, tables_dir))
        assert {
            n
            for (n,) in to_multiset(input_df.select("doc_id"))
            - to_multiset(docs_df.select("doc_id"))
        } == expected_dropped_ids.get(name, set())
        assert name == "bpe" or docs_df.dtypes == input_df.dtypes

    cleaned, encoded = (df.filter("doc_id = 103").first() for df in (input_df, docs_df))
    assert "jo@mail" not in cleaned.text and cleaned.n_chars == len(cleaned.text)
    assert (
        encoded.token_ids
        == BytePairCodec.load(spark)
        .tokenizer.encode(cleaned.text, add_special_tokens=False)
        .ids
    )


def test_edge_case_texts_pass_through_without_labels(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, dict(enumerate(EDGE_CASE_TEXTS)), {})
    ).collect()
    has_words = [(n, bool(split_words(text))) for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert sorted((row.doc_id, row.n_tokens > 0) for row in result) == has_words


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {}, {})).collect() == []
