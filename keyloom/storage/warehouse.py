"""Named tables and supporting directories under a single root."""

from pyspark.sql import SparkSession

from keyloom.storage.filesystem import join_path
from keyloom.storage.quarantine import Quarantine
from keyloom.storage.scratch import create_scratch_folder
from keyloom.storage.table import StoredTable


class Warehouse:
    """A root directory containing ``tables/<name>``, ``quarantine/`` and any job-specific paths."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.quarantine = Quarantine(spark, self.path("quarantine"))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in shared scratch space. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return join_path(self.root, *parts)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path("tables", name))
