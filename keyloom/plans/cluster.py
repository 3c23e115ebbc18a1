"""Write a table as sorted key-range partitions so that key lookups can use partition pruning."""

from pyspark.sql import DataFrame

from keyloom.operators.ordering import assign_ranges, sort_rows

RANGE_NO = "range_no"


def write_key_ranges(df: DataFrame, path: str, key: str, ranges: int) -> DataFrame:
    """Write up to ``ranges`` key ranges as new ``range_no=<n>`` partitions, and return the table read back.

    Each range is sorted and written as consecutive files by as many tasks as its size requires,
    even when it contains only a single key.
    """
    with_ranges = assign_ranges(df, key, ranges, RANGE_NO)
    sort_rows(with_ranges, (RANGE_NO, key)).write.partitionBy(RANGE_NO).parquet(path)
    return df.sparkSession.read.schema(with_ranges.schema).parquet(path)
