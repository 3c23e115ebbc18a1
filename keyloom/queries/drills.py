"""Failure recovery check: interrupt a load just before its commit and show what readers see."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans.changes import apply_changes
from keyloom.queries import sql_parts as sql
from keyloom.queries.inputs import create_live_table, get_latest_batch_date, read_table
from keyloom.sources.uploads import dated_between
from keyloom.storage.table import StoredTable, Version
from keyloom.storage.warehouse import Warehouse


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


class FailBeforeCommitTable(StoredTable):
    """A table that writes its data files but fails before committing them."""

    def commit(self, version: Version) -> None:
        raise SimulatedJobFailure


def daily_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return snapshots of the live table after a failed load of the latest date's changes and after its retry."""
    warehouse = Warehouse.temporary(spark)
    table = create_live_table(warehouse, sf_dir)
    changes = read_table(spark, sf_dir, "daily_changes")
    run_date = get_latest_batch_date(changes)
    run_changes = dated_between(changes, run_date, run_date)
    quarantine = warehouse.quarantine.for_run(run_date)

    def read_snapshot(phase: str) -> DataFrame:
        return (
            StoredTable(spark, table.path).read().selectExpr(f"'{phase}' AS phase", "*")
        )

    with suppress(SimulatedJobFailure):
        apply_changes(run_changes, FailBeforeCommitTable(spark, table.path), quarantine)
    after_failure = read_snapshot("after_stop")
    apply_changes(run_changes, table, quarantine)
    return after_failure.union(read_snapshot("after_retry"))


DAILY_LOAD_RESTART_SQL = f"""WITH {sql.latest_changes_ctes("batch_date = (SELECT max(batch_date) FROM daily_changes)")}
SELECT 'after_stop' AS phase, * FROM keyed_numbers
UNION ALL
SELECT 'after_retry', * FROM ({sql.upsert_query()})"""
