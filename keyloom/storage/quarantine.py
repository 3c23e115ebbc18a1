"""Quarantine storage for rejected records, so that no data is silently dropped."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from keyloom.concurrency import alongside
from keyloom.errors import TableNotFoundError
from keyloom.storage.filesystem import join_path, list_names
from keyloom.storage.table import StoredTable


class Quarantine:
    """A directory of rejected records, with one table per category and run.

    Rerunning replaces that run's previous output, so retries and replays do not create duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, run: str = "load"):
        self.spark = spark
        self.path = path
        self.run = run

    def for_run(self, run: object) -> "Quarantine":
        """Return a quarantine at the same path for another run, such as a date, date range or micro-batch."""
        return Quarantine(self.spark, self.path, str(run))

    def keep(self, category: str, rejected_df: DataFrame) -> DataFrame:
        """Write this run's rejected rows for a category and return them as read back from storage."""
        table = self._table(category, self.run)
        table.replace(rejected_df)
        return table.read()

    def keeping(
        self, category: str, rejected_df: DataFrame
    ) -> AbstractContextManager[None]:
        """Like ``keep``, but write in the background. Commits in the ``with`` block wait for this write to succeed."""
        return alongside(
            self.spark, lambda: self._table(category, self.run).replace(rejected_df)
        )

    def read(self, category: str) -> DataFrame:
        """Read a category's rejected rows across all runs."""
        tables = (
            self._table(category, run)
            for run in list_names(self.spark, join_path(self.path, category))
        )
        versions = [table.version() for table in tables if table.exists()]
        if not versions:
            raise TableNotFoundError(f"no run has kept {category} in {self.path}")
        paths = [path for version in versions for path in version.paths]
        return self.spark.read.option("mergeSchema", True).parquet(*paths)

    def _table(self, category: str, run: str) -> StoredTable:
        return StoredTable(self.spark, join_path(self.path, category, run))
