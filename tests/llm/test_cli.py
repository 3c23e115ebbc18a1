"""End-to-end CLI tests that run the text operators as a scheduler would. Texts, addresses and the key are synthetic."""

import pytest

from keyloom.llm.cli import main
from tests.llm.corpus import generate_prose, split_words
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TEXTS = [
    generate_prose(1, 60),
    generate_prose(1, 60),
    generate_prose(2, 60),
    "### ".join(split_words(generate_prose(3, 60))),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables and runs a job, resolving ``{name}`` arguments to temporary paths."""

    def run_job(command: str, **tables: tuple[str, list]) -> None:
        for name, (schema, rows) in tables.items():
            make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        main(
            [
                str(tmp_path / arg[1:-1]) if arg.startswith("{") else arg
                for arg in command.split()
            ]
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "other", "condition", "expected"),
    [
        ("substring-dedup", None, "text = ''", [1]),
        ("near-dedup --threshold 0.9", None, "true", [0, 2, 3]),
        (
            "decontaminate --benchmark {other}",
            ("item_id bigint, text string", [(1, TEXTS[2])]),
            "true",
            [0, 1, 3],
        ),
        ("quality-rules", None, "n_symbols > 0", [3]),
        (
            "rank-quality --labels {other} --reject-share 0.25",
            ("doc_id bigint, quality int", [(0, 1), (3, 0)]),
            "predicted = 0",
            [3],
        ),
        (
            "identify-language --labelled {other}",
            (
                "text string, lang string",
                [(generate_prose(9, 60), "aa"), ("да нет", "bb")],
            ),
            "lang_pred = 'aa'",
            [0, 1, 2, 3],
        ),
    ],
)
def test_document_jobs_write_expected_rows(
    spark, tmp_path, run, job, other, condition, expected
):
    tables = {"in": (DOCUMENTS_SCHEMA, enumerate(TEXTS))} | (
        {"other": other} if other else {}
    )
    run(job + " --source {in} --output {out}", **tables)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).filter(condition).select("doc_id"),
        zip(expected),
    )


def test_pseudonymized_text_round_trips_through_encode_and_decode(spark, tmp_path, run):
    (tmp_path / "key").write_text("made-up key")
    run(
        "replace-pii --source {raw} --key-file {key} --output {clean}",
        raw=(DOCUMENTS_SCHEMA, [(1, "Mail jo@mail.test")]),
    )
    run("encode --source {clean} --tokenizer byte_bpe_50k.json --output {ids}")
    run("decode --source {ids} --tokenizer byte_bpe_50k.json --output {back}")
    pseudonymized, decoded = (
        spark.read.parquet(str(tmp_path / name)).first().text
        for name in ("clean", "back")
    )
    assert decoded == pseudonymized != "Mail jo@mail.test" and pseudonymized.startswith(
        "Mail "
    )


def test_url_filter_and_warc_jobs_end_to_end(spark, tmp_path, run):
    rows = [(1, "http://a.test/ads/1", "<p>one"), (2, "http://a.test/news", "<p>two")]
    tables = {
        "pages": ("page_id bigint, url string, html string", rows),
        "urls": ("url string, blocked boolean", []),
    }
    run(
        "filter-urls --source {pages} --labelled {urls} --allow test --block A.test/ads/ --output {judged}",
        **tables
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "judged")).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )

    run("write-warc --source {pages} --date 2024-03-16T21:40:00Z --output {archive}")
    run("hash-warc --source {archive} --output {trees}")
    run("audit-warc --source {trees} --replica {trees} --output {report}")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")).select("status", "n_records"),
        [("intact", 2)],
    )
