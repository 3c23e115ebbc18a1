"""The command line: one subcommand per job, for cron or any other scheduler to call."""

import argparse
import datetime
import hashlib
import re
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import KeyloomError
from keyloom.operators.columns import drop_matching
from keyloom.operators.joins import inner_join
from keyloom.operators.ordering import sort_rows
from keyloom.plans import changes, daily_load, generate, initial_load
from keyloom.schemas import CHANGES_SCHEMA, KEY, MEASURES
from keyloom.session import build_session
from keyloom.sinks.publish import DatasetStore
from keyloom.sources.exports import FORMATS
from keyloom.sources.files import read_file
from keyloom.sources.generators import BATCH_ROWS, KEY_SPACE
from keyloom.sources.uploads import UploadFormat, read_uploads
from keyloom.storage.database import DatabaseTable
from keyloom.storage.filesystem import qualify_path
from keyloom.storage.jdbc import Database
from keyloom.storage.quarantine import Quarantine
from keyloom.storage.table import StoredTable
from keyloom.storage.target import Target
from keyloom.streaming.ingest import ingest_changes, ingest_uploads
from keyloom.streaming.runner import parquet_stream, upload_stream

Options = argparse.Namespace
Parser = argparse.ArgumentParser


def run_generate_pair(spark: SparkSession, options: Options) -> None:
    """Publish two generated base extracts that join one to one."""
    generate.publish_pair(_build_store(spark, options), options.rows, options.seed)


def run_generate_batch(spark: SparkSession, options: Options) -> None:
    """Publish one generated, all-zero daily batch."""
    generate.publish_batch(
        _build_store(spark, options),
        options.date,
        options.seed,
        options.rows,
        options.key_space,
    )


def run_initial_load(spark: SparkSession, options: Options) -> None:
    """Build the keyed table from two sets of labelled CSV files."""
    quarantine = _build_quarantine(spark, options, options.left, options.right)
    initial_load.load_extract_files(
        spark, options.left, options.right, _build_target(spark, options), quarantine
    )


def run_daily_load(spark: SparkSession, options: Options) -> None:
    """Validate and upsert the CSV files of one date."""
    uploads = read_uploads(spark, options.source)
    quarantine = Quarantine(spark, options.quarantine)
    daily_load.daily_load(
        options.date,
        uploads,
        _build_target(spark, options),
        quarantine,
        _build_upload_format(options),
    )


def run_backfill(spark: SparkSession, options: Options) -> None:
    """Validate and upsert the CSV files of a range of dates."""
    uploads = read_uploads(spark, options.source)
    quarantine = Quarantine(spark, options.quarantine)
    daily_load.backfill(
        options.first,
        options.last,
        uploads,
        _build_target(spark, options),
        quarantine,
        _build_upload_format(options),
    )


def run_ingest(spark: SparkSession, options: Options) -> None:
    """Validate and upsert the dated CSV files that arrived since the last run."""
    uploads = upload_stream(spark, options.source)
    quarantine = Quarantine(spark, options.quarantine)
    ingest_uploads(
        uploads,
        _build_target(spark, options),
        quarantine,
        options.checkpoint,
        _build_upload_format(options),
    )


def run_daily_flow(spark: SparkSession, options: Options) -> None:
    """Generate a daily batch, publish it, read it back and upsert it."""
    store = _build_store(spark, options)
    target = _build_target(spark, options)
    daily_load.generate_and_load_day(
        options.date,
        options.seed,
        store,
        target,
        options.rows,
        options.key_space,
        options.key,
    )


def run_apply_changes(spark: SparkSession, options: Options) -> None:
    """Upsert a Parquet feed of change rows, the newest change of each key winning."""
    apply = changes.apply_strict_batches if options.strict else changes.apply_changes
    feed = spark.read.parquet(options.changes)
    apply(
        feed,
        _build_target(spark, options),
        _build_quarantine(spark, options, options.changes),
        options.columns,
    )


def run_ingest_changes(spark: SparkSession, options: Options) -> None:
    """Upsert the Parquet files of change rows that arrived since the last run."""
    feed = parquet_stream(spark, options.changes, CHANGES_SCHEMA)
    ingest_changes(
        feed,
        _build_target(spark, options),
        Quarantine(spark, options.quarantine),
        options.checkpoint,
    )


def run_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the table from two Parquet extracts and the whole feed of change rows."""
    left, right = initial_load.with_row_index(
        spark.read.parquet(options.left), spark.read.parquet(options.right)
    )
    quarantine = _build_quarantine(
        spark, options, options.left, options.right, options.changes
    )
    initial_load.rebuild(
        left,
        right,
        spark.read.parquet(options.changes),
        _build_target(spark, options),
        quarantine,
    )


def run_publish(spark: SparkSession, options: Options) -> None:
    """Publish a delimited or fixed-width file as a named CSV dataset."""
    _build_store(spark, options).publish(
        _read_input(spark, options.source, options), options.name
    )


def run_load(spark: SparkSession, options: Options) -> None:
    """Replace a table with a delimited or fixed-width file, taking columns and types from the file."""
    _build_target(spark, options).replace(
        _read_input(spark, options.source, options), options.key
    )


def run_join(spark: SparkSession, options: Options) -> None:
    """Replace a table with the inner join of two files, sorted by the join key."""
    left = _read_input(spark, options.left, options)
    right = _read_input(spark, options.right, options)
    joined = inner_join(left, right, options.on, options.right_on)
    _build_target(spark, options).replace(
        sort_rows(joined, options.on, not options.descending), options.key
    )


def run_upsert(spark: SparkSession, options: Options) -> None:
    """Upsert one delimited or fixed-width file. A null or repeated key fails all of it."""
    target = _build_target(spark, options)
    rows = _read_input(spark, options.source, options)
    spelling = {name.lower(): name for name in target.schema.names}
    target.upsert(
        rows.toDF(*(spelling.get(name.lower(), name) for name in rows.columns))
    )


def run_declare_key(spark: SparkSession, options: Options) -> None:
    """Declare a table's primary key."""
    _build_target(spark, options).declare_key(options.key)


def run_head(spark: SparkSession, options: Options) -> None:
    """Show a table's first rows, by its key if it has one."""
    _build_target(spark, options).head(options.rows).show(options.rows, truncate=False)


def build_parser() -> Parser:
    """All subcommands with their options."""
    parser = Parser(
        prog="keyloom", description="Build large keyed tables and keep them current."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        run: Callable[[SparkSession, Options], None], *groups: Callable[[Parser], None]
    ) -> Parser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        for add_options in groups:
            add_options(job)
        return job

    job = command(run_generate_pair, _store_options)
    job.add_argument("--rows", type=int, required=True, help="rows on each side")
    job.add_argument("--seed", type=int, default=0)

    command(run_generate_batch, _store_options, _date_option, _batch_options)
    command(run_initial_load, _side_options, _target_options, _run_options)
    command(
        run_daily_load,
        _date_option,
        _upload_options,
        _target_options,
        _quarantine_option,
    )

    job = command(run_backfill, _upload_options, _target_options, _quarantine_option)
    job.add_argument(
        "--first",
        type=datetime.date.fromisoformat,
        help="first date (default: the earliest)",
    )
    job.add_argument(
        "--last",
        type=datetime.date.fromisoformat,
        help="last date (default: the latest)",
    )

    command(
        run_ingest,
        _upload_options,
        _target_options,
        _quarantine_option,
        _checkpoint_option,
    )

    job = command(
        run_daily_flow, _store_options, _date_option, _batch_options, _target_options
    )
    job.add_argument("--key", default=KEY, help="the table's name for the batch's ID")

    job = command(run_apply_changes, _changes_option, _target_options, _run_options)
    job.add_argument(
        "--columns", nargs="+", default=MEASURES, help="the columns to change"
    )
    job.add_argument(
        "--strict",
        action="store_true",
        help="apply whole batches in arrival order instead",
    )

    command(
        run_ingest_changes,
        _changes_option,
        _target_options,
        _quarantine_option,
        _checkpoint_option,
    )
    command(run_rebuild, _side_options, _changes_option, _target_options, _run_options)

    job = command(run_publish, _source_option, _file_options, _store_options)
    job.add_argument("--name", required=True, help="name of the dataset")

    command(run_load, _source_option, _file_options, _target_options, _key_option)

    job = command(run_join, _side_options, _file_options, _target_options, _key_option)
    job.add_argument("--on", nargs="+", required=True, help="key columns")
    job.add_argument(
        "--right-on",
        nargs="+",
        help="key columns of the right side, if they are named otherwise",
    )
    job.add_argument("--descending", action="store_true")

    command(run_upsert, _source_option, _file_options, _target_options)
    command(run_declare_key, _target_options).add_argument(
        "--key", nargs="+", required=True
    )
    command(run_head, _target_options).add_argument("--rows", type=int, default=5)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = build_parser().parse_args(arguments)
    try:
        options.run(build_session(), options)
    except KeyloomError as error:
        raise SystemExit(f"keyloom: {error}") from error


def _target_options(job: Parser) -> None:
    job.add_argument(
        "--table",
        required=True,
        help="the table's folder, or its name if there is a --jdbc-url",
    )
    job.add_argument(
        "--jdbc-url", help="keep the table in this PostgreSQL or Derby database"
    )
    job.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of name=value lines, such as user and password",
    )
    job.add_argument(
        "--connections", type=int, default=8, help="most database connections at a time"
    )


def _build_target(spark: SparkSession, options: Options) -> Target:
    if options.jdbc_url is None:
        return StoredTable(spark, options.table)
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return DatabaseTable(
        Database(spark, options.jdbc_url, properties, options.connections),
        options.table,
    )


def _store_options(job: Parser) -> None:
    job.add_argument("--root", required=True, help="storage root, as any Hadoop URI")
    job.add_argument("--prefix", default="", help="folder below the root")
    job.add_argument(
        "--overwrite", action="store_true", help="replace a dataset of the same name"
    )


def _build_store(spark: SparkSession, options: Options) -> DatasetStore:
    return DatasetStore(
        spark,
        options.root,
        options.prefix,
        "overwrite" if options.overwrite else "errorifexists",
    )


def _upload_options(job: Parser) -> None:
    job.add_argument(
        "--source",
        required=True,
        help="folder that holds new_data_<date>.csv at any depth",
    )
    job.add_argument("--sep", default=",")
    job.add_argument("--key", default=KEY)
    job.add_argument(
        "--columns",
        nargs="+",
        default=MEASURES,
        help="measures, as the table names them",
    )


def _build_upload_format(options: Options) -> UploadFormat:
    return UploadFormat(options.key, tuple(options.columns), options.sep)


def _file_options(job: Parser) -> None:
    job.add_argument(
        "--format",
        choices=FORMATS,
        help="default: the last three characters of the path",
    )
    job.add_argument("--sep", default=",")
    job.add_argument(
        "--columns", nargs="+", help="columns to keep (default: all but row labels)"
    )
    job.add_argument(
        "--sample-lines",
        type=int,
        help="find fixed-width columns in so many lines, and cut wider values",
    )


def _read_input(spark: SparkSession, path: str, options: Options) -> DataFrame:
    return drop_matching(
        read_file(
            spark,
            path,
            options.columns,
            options.sep,
            options.format,
            options.sample_lines,
        )
    )


def _source_option(job: Parser) -> None:
    job.add_argument("--source", required=True, help="file, folder or pattern")


def _side_options(job: Parser) -> None:
    job.add_argument("--left", required=True, help="file, folder or pattern")
    job.add_argument("--right", required=True, help="file, folder or pattern")


def _key_option(job: Parser) -> None:
    job.add_argument("--key", nargs="+", default=(), help="primary key to declare")


def _quarantine_option(job: Parser) -> None:
    job.add_argument(
        "--quarantine", required=True, help="folder for what cannot be loaded"
    )


def _run_options(job: Parser) -> None:
    _quarantine_option(job)
    job.add_argument(
        "--run-name",
        help="a run supersedes the rejects of one so named (default: after its sources)",
    )


def _build_quarantine(
    spark: SparkSession, options: Options, *sources: str
) -> Quarantine:
    origin = "\n".join(
        [options.table, *(qualify_path(spark, source) for source in sources)]
    )
    readable = re.sub(r"[^A-Za-z0-9]+", "-", Path(sources[0]).name)
    run = (
        options.run_name
        or f"{readable}-{hashlib.sha256(origin.encode()).hexdigest()[:12]}"
    )
    return Quarantine(spark, options.quarantine, run)


def _changes_option(job: Parser) -> None:
    job.add_argument(
        "--changes", required=True, help="Parquet file or folder of change rows"
    )


def _checkpoint_option(job: Parser) -> None:
    job.add_argument(
        "--checkpoint", required=True, help="shared folder that keeps the progress"
    )


def _date_option(job: Parser) -> None:
    job.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="default: today",
    )


def _batch_options(job: Parser) -> None:
    job.add_argument("--rows", type=int, default=BATCH_ROWS)
    job.add_argument(
        "--key-space", type=int, default=KEY_SPACE, help="keys are drawn below this"
    )
    job.add_argument("--seed", type=int, default=0)
