"""Copy-on-write Parquet upserts that rewrite only the files a batch touches.

A file is touched if it contains an updated key or if a new key falls within its min/max range. Ranges use the
leading key column. Each new file is sorted by key and never spans an untouched file's range, so a table stored
in key order stays in key order.
"""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from keyloom.functions.sql import quote, quote_all
from keyloom.inspection import fits_broadcast
from keyloom.operators.upsert import (
    find_rows_to_insert,
    update_existing_rows,
    upsert_in_key_order,
)
from keyloom.storage.filesystem import qualify_path, scan_parquet

# Output partition column: rows with different values are written to different files.
_PART_COLUMN = "keyloom_part"
# A single-shuffle merge is faster than a broadcast upsert once both this fraction and number of touched rows change.
_MERGED_SHARE, _MERGED_ROWS = 0.05, 1000


def rewrite_touched_files(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str],
    output_dir: str,
) -> tuple[str, ...]:
    """Write new and rewritten files to ``output_dir`` and return all paths that make up the updated table.

    ``target_df`` must be a plain file scan. ``batch_df`` must have matching types and one row per key, and should be
    cheap to re-read. Only key columns are read from untouched files. One row per file is collected to the driver, as
    in Spark's own file listing.
    """
    if not target_df.inputFiles():
        upsert_in_key_order([target_df], batch_df, key).write.parquet(output_dir)
        return (output_dir,)

    spark = target_df.sparkSession
    leading_key = F.col(quote(key[0]))
    ranges = _collect_file_key_ranges(target_df, batch_df, key)
    n_rows = ranges["n_rows"].to_numpy()
    n_changed = ranges["n_changed"].to_numpy()
    is_touched = n_changed > 0
    if not is_touched.all():
        range_index = _find_range_index(ranges, leading_key)
        in_range_df = batch_df.where(
            leading_key <= F.get(_ranges_to_literal(ranges), range_index)["greatest"]
        )
        is_touched[in_range_df.select(range_index).distinct().toArrow()[0]] = True
    touched = ranges.filter(is_touched)
    untouched = ranges.filter(~is_touched)

    touched_df = scan_parquet(spark, _get_file_paths(spark, touched), target_df.schema)
    if fits_broadcast(batch_df) and n_changed.sum() < max(
        _MERGED_SHARE * n_rows[is_touched].sum(), _MERGED_ROWS
    ):
        merged_df = _broadcast_upsert(
            touched_df, batch_df, key, newer_by, ranges, touched
        )
        boundaries = ranges
    else:
        merged_df = upsert_in_key_order([touched_df], batch_df, key, newer_by)
        boundaries = untouched
    if boundaries:
        output_df = merged_df.withColumn(
            _PART_COLUMN, _find_range_index(boundaries, leading_key)
        )
        output_df.sortWithinPartitions(_PART_COLUMN, *quote_all(key)).write.partitionBy(
            _PART_COLUMN
        ).parquet(output_dir)
    else:
        merged_df.sortWithinPartitions(*quote_all(key)).write.parquet(output_dir)
    return (*_get_file_paths(spark, untouched), output_dir)


def _collect_file_key_ranges(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> pa.Table:
    """Collect statistics for each non-empty ``file``, ordered by minimum key.

    These include its index (``number``), min/max key (``least``, ``greatest``), ``n_rows`` and ``n_changed``.
    """
    file_keys_df = target_df.selectExpr(
        *quote_all(key), "_metadata.file_path AS __file"
    )
    flagged_df = file_keys_df.join(
        batch_df.selectExpr(*quote_all(key), "true AS __changed"), list(key), "left"
    )
    ranges_df = flagged_df.groupBy(F.col("__file").alias("file")).agg(
        F.min(quote(key[0])).alias("least"),
        F.max(quote(key[0])).alias("greatest"),
        F.expr("count(*) AS n_rows"),
        F.expr("count(__changed) AS n_changed"),
    )
    sorted_ranges = (
        ranges_df.withColumn("json", F.to_json(F.struct("least", "greatest")))
        .toArrow()
        .sort_by("least")
    )
    return sorted_ranges.append_column(
        "number", pa.array(range(len(sorted_ranges)), pa.int32())
    )


def _ranges_to_literal(ranges: pa.Table) -> Column:
    """Build an array of ``least``/``greatest`` structs, constant-folded from one JSON string for any file count."""
    range_schema = from_arrow_schema(
        ranges.select(["least", "greatest"]).schema, prefer_timestamp_ntz=True
    )
    return F.from_json(
        F.lit(f"[{','.join(ranges['json'].to_pylist())}]"), ArrayType(range_schema)
    )


def _find_range_index(ranges: pa.Table, value: Column) -> Column:
    """Binary search for the index of the last range whose minimum key is at most ``value``, or -1 if there is none."""
    bounds = _ranges_to_literal(ranges)
    steps = [2**power for power in reversed(range(len(ranges).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step)["least"] <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(-1), advance)


def _broadcast_upsert(
    df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str],
    ranges: pa.Table,
    touched: pa.Table,
) -> DataFrame:
    """Upsert a small batch into the touched files' rows, using broadcast joins to avoid shuffling those rows.

    Each insert is attached to the first row of the preceding file in key order, if that file is already being
    rewritten, and then exploded into its own row.
    """
    inserts_df = find_rows_to_insert(df, batch_df, key)
    if not touched:
        return inserts_df.coalesce(1)
    spark = df.sparkSession
    row = F.struct(*quote_all(df.columns))
    range_index = _find_range_index(ranges, F.col(quote(key[0])))
    # Each change touches at most two files, so neither broadcast is much larger than the batch.
    files_df = F.broadcast(spark.createDataFrame(touched.select(["number", "file"])))
    assigned_df = inserts_df.select(row.alias("row"), range_index.alias("number")).join(
        files_df, "number", "left"
    )
    grouped_df = assigned_df.groupBy(F.col("file").alias("__first_of")).agg(
        F.collect_list("row").alias("__arrivals")
    )

    marked_df = df.selectExpr(
        "*", "IF(_metadata.row_index = 0, _metadata.file_path, NULL) AS __first_of"
    )
    updated_df = update_existing_rows(marked_df, batch_df, key, newer_by).join(
        F.broadcast(grouped_df), "__first_of", "left"
    )
    exploded_df = updated_df.select(
        F.inline(F.coalesce(F.array_append("__arrivals", row), F.array(row)))
    )
    return exploded_df.union(
        assigned_df.where("file IS NULL").select("row.*").coalesce(1)
    )


def _get_file_paths(spark: SparkSession, ranges: pa.Table) -> list[str]:
    return [qualify_path(spark, unquote(uri)) for uri in ranges["file"].to_pylist()]
