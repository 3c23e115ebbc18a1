"""Look up rows from earlier micro-batches in a table that holds a stream's state."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.skew import lookup_join
from keyloom.storage.scratch import materialized


@contextmanager
def same_batches(stored: DataFrame, increment: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of the Parquet scan ``stored`` whose ``batch_id`` also appears in ``increment``.

    The result is valid only inside the ``with`` block. Row groups outside the micro-batch's ``batch_id`` range are
    skipped. The IDs are materialized first so that Spark knows their size and can filter the remaining rows without
    a shuffle.
    """
    if not stored.inputFiles():
        yield stored
        return
    with materialized(increment.select("batch_id").distinct()) as batch_ids_df:
        min_id, max_id = batch_ids_df.select(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        yield lookup_join(
            stored.filter(F.col("batch_id").between(min_id, max_id)),
            batch_ids_df,
            "batch_id",
            "semi",
        )
