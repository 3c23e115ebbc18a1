"""The interface that a job's target table must implement."""

import datetime
from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from keyloom.errors import MissingKeyError
from keyloom.operators.columns import Names


class Target(Protocol):
    """A table with atomic writes. Implemented by ``StoredTable`` and ``DatabaseTable``."""

    @property
    def schema(self) -> StructType:
        """The table's schema."""

    @property
    def key(self) -> tuple[str, ...]:
        """The declared primary key; empty if there is none."""

    @property
    def loaded_dates(self) -> set[datetime.date]:
        """The batch dates recorded by upserts since the table was last replaced."""

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def head(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` rows in primary key order, or arbitrary rows if there is no key."""

    def replace(
        self, rows: DataFrame, key: Names = (), *, validate: bool = True
    ) -> None:
        """Overwrite the table's data, schema and primary key."""

    def declare_key(self, key: Names) -> object:
        """Set the primary key, failing if it contains nulls or duplicates."""

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add any missing columns, filled with nulls."""

    def upsert(
        self,
        changes_df: DataFrame,
        *,
        newer_by: Sequence[str] = (),
        validate: bool = True,
        dates: Collection[datetime.date] = (),
    ) -> None:
        """Upsert rows with the semantics of ``keyloom.operators.upsert.upsert`` and record ``dates`` as loaded."""


def require_key(table: Target) -> tuple[str, ...]:
    """Return the table's primary key or raise ``MissingKeyError``. Upserts need a key to match changes to rows."""
    key = table.key
    if not key:
        raise MissingKeyError(
            f"{table} has no primary key; declare one before upserting"
        )
    return key
