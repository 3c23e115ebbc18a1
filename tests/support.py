"""Test helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import chain, takewhile
from pathlib import Path

import duckdb
import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from keyloom.schemas import to_struct_type

# Each example runs Spark jobs, so use a small, deterministic set of examples.
FEW_EXAMPLES = hypothesis.settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

# Disable broadcast joins and partition coalescing so small tables get the same query plans as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a small DataFrame from tuples."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), to_struct_type(schema)
    )


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple("<NaN>" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Iterable]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} lacking: {missing[:3]}"


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, tables_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(tables_dir, sql)
    assert actual.columns == expected_columns
    assert_rows_equal(actual, expected_rows)


def read_table_records(tables_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def partition_sizes(df: DataFrame) -> list[int]:
    return list(to_multiset(df.selectExpr("spark_partition_id()")).values())


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of all queries executed in the block."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    plans = []
    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def keys_by_file(df: DataFrame, key: str = "id") -> list[list]:
    """Return the keys of each file in a Parquet scan in storage order, with files sorted by their first keys."""
    keys_by_path = defaultdict(list)
    for path, _, value in sorted(
        df.select("_metadata.file_path", "_metadata.row_index", key).collect()
    ):
        keys_by_path[path].append(value)
    return sorted(keys_by_path.values())


def assert_stored_in_key_order(df: DataFrame, key: str = "id") -> None:
    keys = list(chain.from_iterable(keys_by_file(df, key)))
    assert keys == sorted(keys)
