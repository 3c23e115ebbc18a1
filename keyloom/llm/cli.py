"""The text operators as commands. Each reads Parquet tables and writes its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.llm import bpe, fixity, warc
from keyloom.llm.decontamination import decontaminate
from keyloom.llm.language_id import fit_language_model
from keyloom.llm.minhash import Similarity
from keyloom.llm.near_dedup import drop_near_duplicates
from keyloom.llm.pii import pseudonymize_text
from keyloom.llm.quality_ranker import fit_ranker_from_labels
from keyloom.llm.quality_rules import apply_quality_rules
from keyloom.llm.substring_dedup import remove_duplicate_substrings
from keyloom.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from keyloom.session import build_session

Options = argparse.Namespace


def run_substring_dedup(spark: SparkSession, options: Options) -> None:
    """Cut the later copies of repeated passages out of the documents."""
    remove_duplicate_substrings(
        _read_source(spark, options), options.window_words
    ).write.parquet(options.output)


def run_near_dedup(spark: SparkSession, options: Options) -> None:
    """Keep one document of each group of near copies."""
    similarity = Similarity(options.shingle_words, options.threshold)
    drop_near_duplicates(_read_source(spark, options), similarity).write.parquet(
        options.output
    )


def run_decontaminate(spark: SparkSession, options: Options) -> None:
    """Keep the documents that hold no copy of a benchmark item."""
    benchmark = spark.read.parquet(options.benchmark)
    decontaminate(
        _read_source(spark, options), benchmark, options.max_edit_share
    ).write.parquet(options.output)


def run_quality_rules(spark: SparkSession, options: Options) -> None:
    """Measure every document, and judge it by the base rules and its language's bands."""
    apply_quality_rules(
        _read_source(spark, options), folder=options.tokenizers
    ).write.parquet(options.output)


def run_rank_quality(spark: SparkSession, options: Options) -> None:
    """Score all documents with a ranker that is learned from the labelled ones."""
    documents = _read_source(spark, options)
    ranker = fit_ranker_from_labels(documents, spark.read.parquet(options.labels))
    if options.reject_share is not None:
        ranker = ranker.cut_at(documents, options.reject_share)
    ranker.score(documents).write.parquet(options.output)


def run_identify_language(spark: SparkSession, options: Options) -> None:
    """Predict the language of every document."""
    model = fit_language_model(spark.read.parquet(options.labelled))
    model.predict(_read_source(spark, options)).write.parquet(options.output)


def run_filter_urls(spark: SparkSession, options: Options) -> None:
    """Give every page a verdict on its URL."""
    rules = [
        Rule.parse(verdict, name)
        for verdict in (ALLOW, BLOCK)
        for name in getattr(options, verdict)
    ]
    model = fit_url_model(spark.read.parquet(options.labelled))
    classify_urls(_read_source(spark, options), model, rules).write.parquet(
        options.output
    )


def run_replace_pii(spark: SparkSession, options: Options) -> None:
    """Put surrogates in place of personal data and secrets."""
    pseudonymize_text(
        _read_source(spark, options), Path(options.key_file).read_bytes()
    ).write.parquet(options.output)


def run_encode(spark: SparkSession, options: Options) -> None:
    """Turn documents into token ids."""
    bpe.encode(_read_source(spark, options), _load_codec(spark, options)).write.parquet(
        options.output
    )


def run_decode(spark: SparkSession, options: Options) -> None:
    """Turn token ids back into text."""
    bpe.decode(_read_source(spark, options), _load_codec(spark, options)).write.parquet(
        options.output
    )


def run_write_warc(spark: SparkSession, options: Options) -> None:
    """Archive pages as WARC files."""
    warc.write_warc(_read_source(spark, options), options.output, date=options.date)


def run_hash_warc(spark: SparkSession, options: Options) -> None:
    """Build the Merkle trees of a folder of WARC files."""
    fixity.write_merkle_trees(warc.read_archive(spark, options.source), options.output)


def run_audit_warc(spark: SparkSession, options: Options) -> None:
    """Compare the trees of an archive with those of its replica, and report where they differ."""
    trees = (
        fixity.read_merkle_trees(spark, path)
        for path in (options.source, options.replica)
    )
    fixity.audit_replicas(*trees).write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    """All subcommands with their options."""
    parser = argparse.ArgumentParser(
        prog="keyloom.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        run: Callable[[SparkSession, Options], None], **required: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for option, meaning in {
            "source": "what to work on",
            "output": "a new folder",
            **required,
        }.items():
            job.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=meaning
            )
        return job

    command(run_substring_dedup).add_argument("--window-words", type=int, default=20)

    job = command(run_near_dedup)
    job.add_argument("--shingle-words", type=int, default=Similarity.shingle_words)
    job.add_argument(
        "--threshold",
        type=float,
        default=Similarity.threshold,
        help="least Jaccard similarity",
    )

    job = command(run_decontaminate, benchmark="table of item_id and text")
    job.add_argument(
        "--max-edit-share",
        type=float,
        default=0.2,
        help="share of an item's words that a copy may alter",
    )

    job = command(run_rank_quality, labels="table of doc_id and quality, 1 or 0")
    job.add_argument(
        "--reject-share",
        type=float,
        help="share of all documents to reject (default: as the labels do)",
    )

    job = command(run_filter_urls, labelled="table of url and blocked")
    for verdict in (ALLOW, BLOCK):
        job.add_argument(
            f"--{verdict}", nargs="+", default=(), help="rules such as example.com/ads/"
        )

    coding = [command(run_encode), command(run_decode)]
    for job in coding:
        job.add_argument(
            "--tokenizer", default=bpe.DEFAULT_TOKENIZER, help="name of its JSON file"
        )
    for job in (*coding, command(run_quality_rules)):
        job.add_argument(
            "--tokenizers",
            help="folder of the tokenizers' files (default: TOKENIZER_DIR)",
        )

    command(run_identify_language, labelled="table of text and lang")
    command(run_replace_pii, key_file="local file whose content is the secret key")
    command(run_write_warc, date="time of capture, such as 2024-03-16T21:40:00Z")
    command(run_hash_warc)
    command(run_audit_warc, replica="the other archive's trees")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = build_parser().parse_args(arguments)
    try:
        options.run(build_session(), options)
    except KeyloomError as error:
        raise SystemExit(f"keyloom: {error}") from error


def _read_source(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.parquet(options.source)


def _load_codec(spark: SparkSession, options: Options) -> bpe.BytePairCodec:
    return bpe.BytePairCodec.load(spark, options.tokenizer, options.tokenizers)
