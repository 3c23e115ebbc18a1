"""Global sorting, row numbering and random shuffling without a single-partition bottleneck."""

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyloom.errors import SchemaError
from keyloom.functions import seeded
from keyloom.functions.sql import literal, quote, quote_all
from keyloom.inspection import deterministic_row_salt, task_count
from keyloom.operators.columns import (
    Names,
    as_names,
    require_columns,
    require_unique_names,
    nan_to_null_sql,
)
from keyloom.operators.sketches import estimate_key_boundaries
from keyloom.storage.scratch import materialize

SortDirections = bool | Sequence[bool]

# The final stage of a top-k runs in a single task, so a larger k falls back to a full sort.
MAX_SINGLE_TASK_TOP_K = 100_000
# Broadcasting offsets for this many files (half a petabyte of data) takes about 128 MB.
_MAX_BROADCAST_FILES = 4_000_000

# Spark part file names contain the partition ID and a per-partition file counter.
_PART_FILE_PATTERN = re.compile(
    r"(?P<folder>.*)/part-(?P<partition>\d+)-[^/]*[-.]c(?P<counter>\d+)\.[^/]*"
)


def sort_rows(df: DataFrame, by: Names, ascending: SortDirections = True) -> DataFrame:
    """Sort by one or more columns, with a single direction or one per column. Null and NaN always sort last.

    Ties are broken by a salt based on each row's origin, so even identical rows are spread across many tasks.
    """
    sort_keys = [*_sort_keys(df, by, ascending), "__origin"]
    partitioned = df.selectExpr(
        "*", f"{deterministic_row_salt(df)} AS __origin"
    ).repartitionByRange(task_count(df), *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).drop("__origin")


def number_rows(
    df: DataFrame, by: Names, ascending: SortDirections = True, name: str = "position"
) -> DataFrame:
    """Prepend a consecutive zero-based row number, in ``sort_rows`` order.

    The sorted rows are materialized to shared storage first. Range boundaries are sampled and would
    otherwise change between counting the rows and numbering them.
    """
    return with_stored_position(materialize(sort_rows(df, by, ascending)), name)


def with_stored_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Prepend a zero-based row number to a plain scan of Parquet files written by a single Spark job.

    The number is the row's index within its file plus the row count of all preceding files, and restarts in
    each directory. Only one count per file is collected; the rows are neither sorted nor shuffled.
    """
    require_unique_names([name, *df.columns])
    if len(df.inputFiles()) <= 1:
        return df.selectExpr(f"_metadata.row_index AS {quote(name)}", "*")
    counts = (
        df.groupBy("_metadata.file_path")
        .count()
        .selectExpr("*", "xxhash64(file_path) AS number")
        .collect()
    )
    offsets = df.sparkSession.createDataFrame(_file_offsets(counts))
    indexed = df.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS __file", "_metadata.row_index AS __index"
    )
    return indexed.join(
        F.broadcast(offsets) if len(counts) <= _MAX_BROADCAST_FILES else offsets,
        "__file",
    ).selectExpr(f"__offset + __index AS {quote(name)}", *quote_all(df.columns))


def shuffle_rows(
    df: DataFrame, seed: int, key: Names | None = None, name: str = "position"
) -> DataFrame:
    """Number the rows in a random order determined only by ``seed`` and ``key`` (all columns by default)."""
    key = as_names(df.columns if key is None else key)
    random_sql = seeded.random_bits(
        seeded.derive_seed(seed, "shuffle"), *quote_all(key)
    )
    return number_rows(
        df.selectExpr("*", f"{random_sql} AS __draw"), ["__draw", *key], name=name
    ).drop("__draw")


def top_k(
    df: DataFrame, k: int, by: str, ties: Names = (), name: str = "position"
) -> DataFrame:
    """Return the ``k`` rows with the largest ``by``, numbered from zero. Break ties by ascending ``ties``.

    Rows where ``by`` is null or NaN are excluded.
    """
    order = (by, *as_names(ties))
    ascending = [column != by for column in order]
    sort_keys = _sort_keys(df, order, ascending)
    candidates = df.filter(f"{nan_to_null_sql(df, by)} IS NOT NULL")
    if k > MAX_SINGLE_TASK_TOP_K:
        return number_rows(candidates, order, ascending, name).filter(
            f"{quote(name)} < {k}"
        )
    position = (F.row_number().over(Window.orderBy(*sort_keys)) - 1).cast("bigint")
    return candidates.orderBy(*sort_keys).limit(k).select(position.alias(name), "*")


def preview(df: DataFrame, n: int = 5, by: Names | None = None) -> DataFrame:
    """Return the first ``n`` rows sorted on ``by``. If it is omitted, return any ``n`` rows without a full scan."""
    return (df if by is None else df.orderBy(*_sort_keys(df, by, True))).limit(n)


def assign_ranges(
    df: DataFrame, key: str, n_ranges: int, name: str = "range_no"
) -> DataFrame:
    """Bucket rows into roughly equal-sized ranges of an integer key and add the range number as a column.

    Equal keys share a range and nulls go in the last one. Ranges spanned by a hot key collapse into one,
    so the result may have fewer than ``n_ranges``.
    """
    upper_bounds = sorted(
        {row.boundary for row in estimate_key_boundaries(df, key, n_ranges).collect()}
    )
    return df.selectExpr(
        "*", f"{_binary_search_sql(quote(key), upper_bounds, 0)} AS {quote(name)}"
    )


def _binary_search_sql(expr: str, upper_bounds: Sequence[int], start_index: int) -> str:
    """Build nested SQL ``IF`` expressions that binary-search for the index of the first bound >= ``expr``."""
    if not upper_bounds:
        return str(start_index)
    middle = len(upper_bounds) // 2
    left_sql = _binary_search_sql(expr, upper_bounds[:middle], start_index)
    right_sql = _binary_search_sql(
        expr, upper_bounds[middle + 1 :], start_index + middle + 1
    )
    return f"IF({expr} <= {literal(upper_bounds[middle])}, {left_sql}, {right_sql})"


def _sort_keys(df: DataFrame, by: Names, ascending: SortDirections) -> list[Column]:
    by = as_names(by)
    require_columns(df.columns, by)
    directions = (
        [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    )
    if len(directions) != len(by):
        raise SchemaError(
            f"{len(directions)} directions were given for {len(by)} sort columns"
        )
    columns = [F.expr(nan_to_null_sql(df, name)) for name in by]
    return [
        col.asc_nulls_last() if is_asc else col.desc_nulls_last()
        for col, is_asc in zip(columns, directions)
    ]


def _part_file_sort_key(path: str) -> tuple[str, int, int]:
    match = _PART_FILE_PATTERN.fullmatch(path)
    if match is None:
        raise ValueError(
            f"{path} was not written by Spark, so its place among the files is unknown"
        )
    return match["folder"], int(match["partition"]), int(match["counter"])


def _file_offsets(counts: Sequence[Row]) -> pa.Table:
    """Map each file's path hash to the total row count of the preceding files in the same directory."""
    running_totals: Counter[str] = Counter()
    offsets = {}
    for path, n_rows, path_hash in sorted(
        counts, key=lambda row: _part_file_sort_key(row.file_path)
    ):
        directory = path.rpartition("/")[0]
        offsets[path_hash] = running_totals[directory]
        running_totals[directory] += n_rows
    if len(offsets) < len(counts):
        raise ValueError(
            "the paths of two files have the same hash; write the rows again under new names"
        )
    return pa.table(
        [pa.array(col, pa.int64()) for col in (offsets.keys(), offsets.values())],
        ["__file", "__offset"],
    )
