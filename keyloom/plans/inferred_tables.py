"""Read mixed-format files, inferring each file's schema from all of its lines.

One Spark job or folder per file would not scale to many files. Each record is therefore stored as a self-describing
VARIANT object, and a single job writes all records to a few large files, sorted by source file.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.errors import TableNotFoundError
from keyloom.functions import tokens
from keyloom.inspection import split_count
from keyloom.operators.skew import lookup_join
from keyloom.schemas import to_struct_type
from keyloom.sources import exports
from keyloom.storage.filesystem import join_path, scan_parquet
from keyloom.storage.quarantine import Quarantine
from keyloom.storage.scratch import materialize
from keyloom.storage.table import StoredTable

UNSUPPORTED_FILES = "unsupported_files"
SURPLUS_FIELDS = "surplus_fields"

_TABLES_FOLDER_PROPERTY = "tables_folder"


def read_typed_cells(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine,
    sep: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the files at or under a path into one row per cell, detecting each file's format from its extension.

    Returns ``file_id`` (the file path), ``record_no``, ``column_no``, ``column_name``, ``column_type``, and the value
    in the matching ``<type>_value`` column. ``columns`` limits the result to those names, where a file has them.
    Unsupported files and extra fields are reported in the quarantine.
    """
    records, layouts = _parse_files(exports.read_exports(spark, path, sep), quarantine)
    cells = lookup_join(
        records, layouts.select("file_id", "columns"), "file_id"
    ).selectExpr("*", "inline(columns)")
    if columns is not None:
        cells = cells.filter(F.col("column_name").isin(list(columns)))
    cell = tokens.null_if_missing("get(cells, column_no)")
    value_exprs = (
        f"IF(column_type = '{dtype}', CAST({cell} AS {dtype}), NULL) AS {dtype}_value"
        for dtype in tokens.INFERRED_TYPES
    )
    return cells.selectExpr(
        "file_id", "record_no", "column_no", "column_name", "column_type", *value_exprs
    )


class InferredTables:
    """Per-file tables and their catalog, which has one row per file (``table_name``, ``table_schema``, ``n_rows``)."""

    def __init__(self, catalog: StoredTable):
        self.catalog = catalog
        self.spark = catalog.spark

    def load(self, files: DataFrame, quarantine: Quarantine) -> None:
        """Load each file as a table and overwrite the catalog. Empty files with no header are skipped.

        Unsupported files and extra fields are reported in the quarantine.
        """
        records, layouts = _parse_files(files, quarantine)
        tables = _describe_tables(layouts)
        folder = join_path(self.catalog.path, "tables", uuid.uuid4().hex)
        partitioned = _cast_records(records, tables).repartitionByRange(
            split_count(records), "file_id", "record_no"
        )
        partitioned.sortWithinPartitions("file_id", "record_no").write.parquet(folder)
        self.catalog.replace(
            tables.drop("names", "types"),
            "file_id",
            validate=False,
            notes={_TABLES_FOLDER_PROPERTY: folder},
        )

    def read(self, file_id: int | str) -> DataFrame:
        """Read one file's table with its inferred schema. Parquet statistics let the scan skip other files' data."""
        file_filter = F.col("file_id") == file_id
        entry = self.catalog.read().filter(file_filter).first()
        if entry is None:
            raise TableNotFoundError(f"no table was loaded from file {file_id}")
        typed = (
            self._records()
            .filter(file_filter)
            .selectExpr(f"CAST(record AS STRUCT<{entry.table_schema}>) AS typed")
        )
        return typed.select("typed.*")

    def read_all(self) -> DataFrame:
        """Read every stored record with its ``file_id``, ``table_name``, ``table_schema`` and ``record_no``."""
        return lookup_join(self._records(), self.catalog.read(), "file_id").select(
            "file_id", "table_name", "table_schema", "record_no", "record"
        )

    def _records(self) -> DataFrame:
        version = self.catalog.version()
        schema = StructType(
            [
                version.schema["file_id"],
                *to_struct_type("record_no bigint, record variant"),
            ]
        )
        return scan_parquet(
            self.spark, [version.notes[_TABLES_FOLDER_PROPERTY]], schema
        )


def _parse_files(
    files: DataFrame, quarantine: Quarantine
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the data records and each file's ``n_rows`` and ``columns`` (one per header field)."""
    supported, unsupported = exports.screen_formats(files)
    with quarantine.keeping(UNSUPPORTED_FILES, unsupported):
        records = materialize(exports.split_records(supported))
        layouts = (
            exports.infer_columns(records)
            .groupBy("file_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(column_no, column_name, column_type))) AS columns"
                ),
                F.expr("max(n_values + n_missing) AS n_rows"),
            )
        )
        with quarantine.keeping(SURPLUS_FIELDS, exports.overlong_records(records)):
            return records.filter("record_no IS NOT NULL").select(
                "file_id", "record_no", "cells"
            ), materialize(layouts)


def _describe_tables(layouts: DataFrame) -> DataFrame:
    ddl = "zip_with(names, types, (name, kind) -> '`' || replace(name, '`', '``') || '` ' || kind)"
    schemas = layouts.selectExpr(
        "*",
        f"{_deduplicate_names_sql('columns.column_name')} AS names",
        "columns.column_type AS types",
    )
    return schemas.selectExpr(
        "file_id",
        # Hash non-numeric IDs, since a path is not a valid table name.
        "'file_' || IF(string(file_id) RLIKE '^[0-9]+$', string(file_id), sha1(string(file_id))) AS table_name",
        f"array_join({ddl}, ', ') AS table_schema",
        "n_rows",
        "names",
        "types",
    )


def _deduplicate_names_sql(names: str) -> str:
    """Build SQL that suffixes duplicate names with their position, or all names if that still leaves a collision."""
    suffixed = "name || '.' || place"
    is_first = f"array_position(transform({names}, other -> lower(other)), lower(name)) = place + 1"
    deduplicated = (
        f"transform({names}, (name, place) -> IF({is_first}, name, {suffixed}))"
    )
    is_distinct = f"size(array_distinct(transform({deduplicated}, other -> lower(other)))) = size({names})"
    return f"IF({is_distinct}, {deduplicated}, transform({names}, (name, place) -> {suffixed}))"


def _cast_records(records: DataFrame, tables: DataFrame) -> DataFrame:
    cell = tokens.null_if_missing("get(cells, place)")
    casts = " ".join(
        f"WHEN '{dtype}' THEN CAST(CAST({cell} AS {dtype}) AS VARIANT)"
        for dtype in tokens.INFERRED_TYPES
    )
    record_expr = f"to_variant_object(map_from_arrays(names, transform(types, (kind, place) -> CASE kind {casts} END)))"
    layouts = tables.select("file_id", "names", "types")
    return lookup_join(records, layouts, "file_id").selectExpr(
        "file_id", "record_no", f"{record_expr} AS record"
    )
