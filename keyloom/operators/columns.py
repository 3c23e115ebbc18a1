"""Select, rename and cast columns. None of these operations triggers a shuffle."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StructType

from keyloom.errors import SchemaError
from keyloom.functions import numeric
from keyloom.functions.sql import quote, quote_all

Names = str | Sequence[str]

# Matches the default names that pandas and Spark assign to columns with a blank header.
INDEX_COLUMN_PATTERN = r"^Unnamed|^_c[0-9]+\Z"


def as_names(names: Names) -> tuple[str, ...]:
    """Normalize one or more column names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def require_columns(
    available: Sequence[str], required: Iterable[str], table_label: str = "the source"
) -> None:
    """Raise ``SchemaError`` if any required column is missing. Matching is case-sensitive."""
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(
            f"{table_label} lacks the columns {missing}; it has {list(available)}"
        )


def require_unique_names(names: Sequence[str]) -> None:
    """Raise ``SchemaError`` on duplicate column names, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = [name for name in names if name_counts[name.lower()] > 1]
    if duplicates:
        raise SchemaError(f"column names must differ by more than case: {duplicates}")


def keep_columns(df: DataFrame, names: Names | None = None) -> DataFrame:
    """Select the named columns, preserving the source column order. Keep all columns if ``names`` is None."""
    if names is None:
        return df
    selected = as_names(names)
    require_columns(df.columns, selected)
    return df.selectExpr(*(quote(name) for name in df.columns if name in selected))


def move_to_front(df: DataFrame, names: Names) -> DataFrame:
    """Move the named columns to the front, in the order given."""
    leading = as_names(names)
    return df.selectExpr(
        *quote_all([*leading, *(name for name in df.columns if name not in leading)])
    )


def drop_matching(df: DataFrame, pattern: str = INDEX_COLUMN_PATTERN) -> DataFrame:
    """Drop columns whose name contains a regex match; by default, index columns left in re-saved CSV files."""
    return df.selectExpr(
        *quote_all(name for name in df.columns if not re.search(pattern, name))
    )


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise SchemaError(
            f"{len(names)} names were given for {len(df.columns)} columns"
        )
    require_unique_names(names)
    return df.toDF(*names)


def copy_column(df: DataFrame, source: str, to: str) -> DataFrame:
    """Copy ``source`` into column ``to``, overwriting it in place if it exists and appending it otherwise."""
    require_columns(df.columns, [source])
    return df.withColumn(to, df[quote(source)])


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return (
        numeric.nan_to_null(quote(name))
        if numeric.is_floating(df.schema[name].dataType)
        else quote(name)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    if not any(numeric.is_floating(field.dataType) for field in df.schema):
        return df
    return df.selectExpr(
        *(f"{nan_to_null_sql(df, name)} AS {quote(name)}" for name in df.columns)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column to its type in the target schema, matching by name.

    Fractional values cast to integers are rounded half away from zero, and NaN becomes null.
    Columns missing from the target raise ``SchemaError``; extra target columns are allowed.
    """
    require_columns(schema.names, df.columns, "the target")
    return df.selectExpr(
        *(
            f"{_cast_sql(quote(field.name), field.dataType, schema[field.name].dataType)} AS {quote(field.name)}"
            for field in df.schema
        )
    )


def _cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    type_name = target_type.simpleString()
    if numeric.is_floating(source_type):
        if target_type in numeric.INTEGER_BITS:
            return numeric.round_to(expr, type_name)
        expr = numeric.nan_to_null(expr)
    elif isinstance(source_type, DecimalType) and target_type in numeric.INTEGER_BITS:
        expr = f"round({expr})"
    return (
        expr
        if source_type.simpleString() == type_name
        else f"CAST({expr} AS {type_name})"
    )
