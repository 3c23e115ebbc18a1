"""Versioned Parquet tables with primary keys and atomic commits.

Rows are always written to a new directory under ``data/``. They become visible when a small JSON manifest
referencing them is committed under ``versions/``, so readers never see partial writes from a failed job.
Files are never modified or deleted, so every earlier version stays readable. A table supports one writer at
a time; a concurrent writer fails on commit.
"""

import datetime
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keyloom.concurrency import wait_for_background_tasks
from keyloom.errors import TableNotFoundError, WriteConflictError
from keyloom.operators.columns import (
    Names,
    as_names,
    cast_to_schema,
    require_columns,
    require_unique_names,
)
from keyloom.operators.keys import KeyProfile, profile_key
from keyloom.operators.ordering import preview
from keyloom.storage import filesystem
from keyloom.storage.filesystem import join_path
from keyloom.storage.rewrite import rewrite_touched_files
from keyloom.storage.scratch import materialized
from keyloom.storage.target import require_key

_LOADED_DATES_PROPERTY = "loaded_dates"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds job progress metadata, committed atomically with the data."""

    number: int
    schema: StructType
    paths: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def followed_by(self, **overrides: Any) -> "Version":
        return replace(self, number=self.number + 1, **overrides)

    def to_json(self) -> str:
        manifest = {
            "schema": self.schema.jsonValue(),
            "paths": self.paths,
            "key": self.key,
            "notes": self.notes,
        }
        return json.dumps(manifest)

    @classmethod
    def from_json(cls, number: int, text: str) -> "Version":
        manifest = json.loads(text)
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            number,
            schema,
            tuple(manifest["paths"]),
            tuple(manifest["key"]),
            manifest["notes"],
        )


class StoredTable:
    """A versioned Parquet table at any Hadoop path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._newest_seen: Version | None = None

    def __repr__(self) -> str:
        return f"StoredTable({self.path!r})"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version numbers start at 1."""
        if number is not None:
            return self._load(number)
        latest_number = self._newest_number()
        if self._newest_seen is None or self._newest_seen.number != latest_number:
            self._newest_seen = self._load(latest_number)
        return self._newest_seen

    @property
    def schema(self) -> StructType:
        return self.version().schema

    @property
    def key(self) -> tuple[str, ...]:
        return self.version().key

    @property
    def loaded_dates(self) -> set[datetime.date]:
        return set(
            map(
                datetime.date.fromisoformat,
                self.version().notes.get(_LOADED_DATES_PROPERTY, ()),
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later commits do not affect the result."""
        snapshot = self.version(version)
        return self._scan(snapshot.schema, snapshot.paths)

    def head(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` rows in primary key order, or arbitrary rows if there is no key."""
        return preview(self.read(), n, self.key or None)

    def create(self, schema: StructType, key: Names = ()) -> None:
        """Create an empty table if it does not already exist."""
        require_unique_names(schema.names)
        require_columns(schema.names, as_names(key))
        if not self.exists():
            self.commit(Version(1, schema, key=as_names(key)))

    def replace(
        self,
        rows: DataFrame,
        key: Names = (),
        *,
        validate: bool = True,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table's data and schema, preserving the input order.

        The key is validated against the written files. Pass ``validate=False`` if it is unique by construction.
        """
        require_columns(rows.columns, as_names(key))
        version = Version(
            self._newest_number() + 1,
            rows.schema,
            (self._write(rows),),
            as_names(key),
            notes or {},
        )
        if version.key and validate:
            profile_key(
                self._scan(version.schema, version.paths), version.key
            ).require_valid()
        self.commit(version)

    def append(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append rows to a table that has no primary key."""
        current = self.version()
        if current.key:
            raise WriteConflictError(
                f"{self} has a primary key, which appending could break; upsert instead"
            )
        paths = (*current.paths, self._write(rows.to(current.schema)))
        self.commit(
            current.followed_by(paths=paths, notes={**current.notes, **(notes or {})})
        )

    def declare_key(self, key: Names) -> KeyProfile:
        """Set the primary key, or raise ``KeyViolationError`` if it contains nulls or duplicates."""
        profile = self.try_declare_key(key)
        profile.require_valid()
        return profile

    def try_declare_key(self, key: Names) -> KeyProfile:
        """Set the primary key only if it is valid, and return its profile either way."""
        current = self.version()
        profile = profile_key(self._scan(current.schema, current.paths), key)
        if profile.is_valid:
            self.commit(current.followed_by(key=profile.key))
        return profile

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add any missing columns without rewriting files. The new columns are null for existing rows."""
        current = self.version()
        new_fields = [
            StructField(f.name, f.dataType)
            for f in fields
            if f.name not in current.schema.names
        ]
        if new_fields:
            schema = StructType(current.schema.fields + new_fields)
            require_unique_names(schema.names)
            self.commit(current.followed_by(schema=schema))

    def upsert(
        self,
        changes_df: DataFrame,
        *,
        newer_by: Sequence[str] = (),
        validate: bool = True,
        dates: Collection[datetime.date] = (),
    ) -> None:
        """Upsert rows by primary key, with the semantics of ``keyloom.operators.upsert.upsert``.

        Only files touched by the changes are rewritten, in key order. An empty batch rewrites nothing.
        """
        key = require_key(self)
        current = self.version()
        metrics = Observation()
        require_columns(changes_df.columns, (*key, *newer_by), "the batch")
        paths = current.paths
        with materialized(
            cast_to_schema(changes_df, current.schema).observe(
                metrics, F.count("*").alias("n_rows")
            )
        ) as batch_df:
            if validate:
                profile_key(batch_df, key).require_valid()
            if metrics.get["n_rows"]:
                target_df = self._scan(current.schema, paths)
                paths = rewrite_touched_files(
                    target_df, batch_df, key, newer_by, self._new_folder()
                )
        loaded_dates = sorted(day.isoformat() for day in self.loaded_dates.union(dates))
        self.commit(
            current.followed_by(
                paths=paths,
                notes={**current.notes, _LOADED_DATES_PROPERTY: loaded_dates},
            )
        )

    def commit(self, version: Version) -> None:
        """Commit a version atomically. This is the only step that makes changes visible to readers."""
        wait_for_background_tasks()
        if not filesystem.create_text_atomically(
            self.spark, self._record_path(version.number), version.to_json()
        ):
            raise WriteConflictError(
                f"another writer committed version {version.number} of {self} first"
            )
        self._newest_seen = version

    def _new_folder(self) -> str:
        return filesystem.qualify_path(
            self.spark, join_path(self.path, "data", uuid.uuid4().hex)
        )

    def _write(self, rows: DataFrame) -> str:
        output_dir = self._new_folder()
        rows.write.parquet(output_dir)
        return output_dir

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return filesystem.scan_parquet(
            self.spark, paths, schema, recursiveFileLookup=True
        )

    def _record_path(self, number: int) -> str:
        return join_path(self.path, "versions", f"{number:010d}.json")

    def _load(self, number: int) -> Version:
        if not self._has(number):
            raise TableNotFoundError(
                f"{self} has no version {number}"
                if number
                else f"{self} does not exist"
            )
        return Version.from_json(
            number, filesystem.read_text(self.spark, self._record_path(number))
        )

    def _has(self, number: int) -> bool:
        return filesystem.exists(self.spark, self._record_path(number))

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search. Versions are contiguous, so no listing is needed."""
        latest_number = self._newest_seen.number if self._newest_seen else 0
        step = 1
        while step:
            if self._has(latest_number + step):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return latest_number
