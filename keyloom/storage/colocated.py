"""Co-located tables: written once with matching buckets so that later joins on the bucket key avoid a shuffle.

A hot key would skew one bucket, and therefore one task in every join. Rows with hot keys are stored in a
separate, unbucketed table, and only those rows go through a regular join.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from keyloom.errors import SchemaError
from keyloom.functions.sql import is_in, literal, quote
from keyloom.inspection import estimated_bytes, fits_broadcast
from keyloom.operators.columns import keep_columns
from keyloom.operators.joins import inner_join
from keyloom.operators.keys import count_keys
from keyloom.operators.skew import HOT_ROWS
from keyloom.storage.filesystem import join_path

TARGET_BUCKET_BYTES = 1024**3
MAX_BUCKETS = 100_000
_LAYOUT_PROPERTY = "keyloom.layout"


@dataclass(frozen=True)
class Colocated:
    """A table split in two: ``hot`` holds the rows for ``hot_keys`` and ``bucketed`` holds all other rows."""

    key: str
    bucketed: DataFrame
    hot: DataFrame
    hot_keys: frozenset

    def rows(self) -> DataFrame:
        """Return the union of the bucketed and hot-key rows."""
        return self.bucketed.unionByName(self.hot) if self.hot_keys else self.bucketed

    def select(self, *names: str) -> "Colocated":
        """Select the key and the named columns."""
        columns = (self.key, *names)
        return replace(
            self,
            bucketed=keep_columns(self.bucketed, columns),
            hot=keep_columns(self.hot, columns),
        )

    def join(self, other: "Colocated") -> "Colocated":
        """Run a bucketed inner join, naming columns as ``inner_join`` does. The result can be joined again."""
        if self.key != other.key:
            raise SchemaError(
                f"tables arranged by {self.key} and by {other.key} are not co-located"
            )
        # Null-safe equality would force a shuffle on both sides, and the tables have no null keys anyway.
        bucketed_df = inner_join(
            self.bucketed.hint("merge"),
            other.bucketed,
            self.key,
            nulls_match=False,
            split_hot_keys=False,
        )
        all_hot_keys = self.hot_keys | other.hot_keys
        if not all_hot_keys:
            return Colocated(self.key, bucketed_df, bucketed_df.limit(0), all_hot_keys)
        hot_df = inner_join(
            self._rows_of(all_hot_keys),
            other._rows_of(all_hot_keys),
            self.key,
            nulls_match=False,
        )
        return Colocated(self.key, bucketed_df, hot_df, all_hot_keys)

    def _rows_of(self, keys: frozenset) -> DataFrame:
        return self.hot.unionByName(
            self.bucketed.filter(is_in(quote(self.key), sorted(keys - self.hot_keys)))
        )


def choose_bucket_count(tables: Sequence[DataFrame]) -> int:
    """Choose a shared bucket count: about 1 GiB per bucket for the largest table, and at least one bucket per core."""
    buckets_by_size = math.ceil(max(map(estimated_bytes, tables)) / TARGET_BUCKET_BYTES)
    return min(
        max(buckets_by_size, tables[0].sparkSession.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )


def store_colocated(
    rows: DataFrame, name: str, path: str, key: str, buckets: int
) -> Colocated:
    """Write a new catalog table bucketed by an integer or string key, dropping rows with null keys.

    Tables that will be joined must use the same number of ``buckets``.
    """
    spark = rows.sparkSession
    hot_keys = [] if fits_broadcast(rows) else _find_bucket_hot_keys(rows, key, buckets)
    is_hot = is_in(quote(key), hot_keys)
    if hot_keys:
        rows.filter(is_hot).write.saveAsTable(
            _hot_table_name(name), "parquet", path=join_path(path, "hot")
        )
    # Repartition to match the bucketing so that each bucket is written as a single sorted file.
    non_hot_df = rows.filter(f"{quote(key)} IS NOT NULL AND NOT {is_hot}").repartition(
        buckets, quote(key)
    )
    non_hot_df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        name, "parquet", path=join_path(path, "buckets")
    )
    layout = json.dumps({"key": key, "hot_keys": hot_keys})
    spark.sql(
        f"ALTER TABLE IDENTIFIER({literal(name)}) SET TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {literal(layout)})"
    )
    return _open_colocated(spark, name, key, hot_keys)


def read_colocated(spark: SparkSession, name: str) -> Colocated:
    """Read a table written by ``store_colocated`` in this or an earlier job."""
    property_row = spark.sql(
        f"SHOW TBLPROPERTIES IDENTIFIER({literal(name)}) ('{_LAYOUT_PROPERTY}')"
    ).first()
    layout = json.loads(property_row.value)
    return _open_colocated(spark, name, layout["key"], layout["hot_keys"])


def _find_bucket_hot_keys(rows: DataFrame, key: str, buckets: int) -> list:
    """Return the keys (at most ``2 * buckets``) with more rows than both half an average bucket and ``HOT_ROWS``."""
    threshold = max(rows.count() // (2 * buckets), HOT_ROWS)
    key_counts_df = count_keys(rows.filter(f"{quote(key)} IS NOT NULL"), key)
    return sorted(
        row[key] for row in key_counts_df.filter(f"n_rows > {threshold}").collect()
    )


def _open_colocated(
    spark: SparkSession, name: str, key: str, hot: Sequence
) -> Colocated:
    df = spark.table(name)
    return Colocated(
        key,
        df,
        spark.table(_hot_table_name(name)) if hot else df.limit(0),
        frozenset(hot),
    )


def _hot_table_name(name: str) -> str:
    return f"{name}_hot"
