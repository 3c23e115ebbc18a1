"""Primary key checks. All use partial aggregation, so a hot key shuffles only one row per task."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import KeyViolationError
from keyloom.functions.sql import any_null, quote_all
from keyloom.operators.columns import Names, as_names, require_columns


@dataclass(frozen=True)
class KeyProfile:
    """Row, null and duplicate counts for a candidate primary key."""

    key: tuple[str, ...]
    n_rows: int
    n_null_rows: int
    n_repeated_keys: int

    @property
    def is_valid(self) -> bool:
        return self.n_null_rows == 0 and self.n_repeated_keys == 0

    def require_valid(self) -> None:
        """Raise ``KeyViolationError`` if any key is null or duplicated."""
        if not self.is_valid:
            raise KeyViolationError(
                f"({', '.join(self.key)}) is not a primary key: {self.n_null_rows} rows have a null key "
                f"and {self.n_repeated_keys} keys are repeated"
            )


def count_keys(df: DataFrame, key: Names) -> DataFrame:
    """Count the rows per key as ``n_rows``. Nulls are grouped like any other value."""
    key = as_names(key)
    require_columns(df.columns, key)
    return df.groupBy(*quote_all(key)).agg(F.count("*").alias("n_rows"))


def key_violation_sql(key: Names, count_sql: str = "n_rows") -> str:
    """Return a SQL expression that classifies a counted key as ``null_key``, ``repeated_key`` or null if valid."""
    return f"CASE WHEN {any_null(as_names(key))} THEN 'null_key' WHEN {count_sql} > 1 THEN 'repeated_key' END"


def find_key_violations(df: DataFrame, key: Names) -> DataFrame:
    """Return null or duplicate key values, with ``violation`` and ``n_rows`` columns."""
    return (
        count_keys(df, key)
        .selectExpr(
            *quote_all(as_names(key)),
            f"{key_violation_sql(key)} AS violation",
            "n_rows",
        )
        .filter("violation IS NOT NULL")
    )


def profile_key(df: DataFrame, key: Names) -> KeyProfile:
    """Count total rows, null-key rows and duplicate keys in one job over the key columns."""
    totals = count_keys(df, key).selectExpr(
        "coalesce(sum(n_rows), 0)",
        f"coalesce(sum(n_rows) FILTER (WHERE {key_violation_sql(key)} = 'null_key'), 0)",
        f"count_if({key_violation_sql(key)} = 'repeated_key')",
    )
    return KeyProfile(as_names(key), *totals.first())
