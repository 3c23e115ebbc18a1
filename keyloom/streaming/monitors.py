"""Streaming monitors for change records, with results persisted to tables that can be queried at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.concurrency import alongside
from keyloom.errors import WriteConflictError
from keyloom.operators.keys import key_violation_sql
from keyloom.schemas import KEY, columns_ddl
from keyloom.storage.table import StoredTable
from keyloom.streaming.memory import same_batches
from keyloom.streaming.runner import stream_id, work_off

_COUNT_COLUMNS = ("n_rows", "n_existing", "n_new", "n_null_key", "n_late")


def count_by_date(changes: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Count total, existing-key, new-key, null-key and late-arriving rows per ``batch_date``.

    Rows are pre-aggregated by date and key to avoid join skew: a hot key contributes only one row per date.
    """
    key_counts = changes.groupBy("batch_date", KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(to_date(landed_at) > batch_date) AS n_late"),
    )
    return (
        key_counts.join(known_keys.selectExpr(KEY, "true AS known"), KEY, "left")
        .groupBy("batch_date")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(known, n_rows, 0)) AS n_existing"),
            F.expr(f"sum(IF(known IS NULL AND {KEY} IS NOT NULL, n_rows, 0)) AS n_new"),
            F.expr(f"sum(IF({KEY} IS NULL, n_rows, 0)) AS n_null_key"),
            F.expr("sum(n_late) AS n_late"),
        )
    )


def track_daily_counts(
    changes: DataFrame, known_keys: DataFrame, counts: StoredTable, checkpoint: str
) -> None:
    """Add unprocessed rows to the running ``count_by_date`` totals in the ``counts`` table.

    The micro-batch ID is committed atomically with the totals, so a replayed micro-batch is not double-counted.
    """
    counts.create(
        StructType.fromDDL(f"batch_date date, {columns_ddl(_COUNT_COLUMNS, 'bigint')}"),
        "batch_date",
    )

    def process_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = stream_id(batch_df)
        progress = counts.version().notes
        if progress.get("stream", query_id) != query_id:
            raise WriteConflictError(
                f"{counts} holds the sums of another stream; a new checkpoint needs a new table"
            )
        if epoch_id > progress.get("increment", -1):
            combined = counts.read().unionByName(count_by_date(batch_df, known_keys))
            totals = combined.groupBy("batch_date").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
            counts.replace(
                totals,
                "batch_date",
                validate=False,
                notes={"stream": query_id, "increment": epoch_id},
            )

    work_off(
        changes.select("batch_date", "landed_at", KEY), checkpoint, process_micro_batch
    )


def find_batch_key_violations(lines: DataFrame) -> DataFrame:
    """Return null and duplicate keys per batch, with ``n_lines`` and ``first_line``. Redelivered rows count once."""
    return (
        lines.groupBy("batch_id", KEY)
        .agg(
            F.expr("count(DISTINCT line_no) AS n_lines"),
            F.expr("min(DISTINCT line_no) AS first_line"),
        )
        .selectExpr(
            "batch_id",
            KEY,
            f"{key_violation_sql(KEY, 'n_lines')} AS violation",
            "n_lines",
            "first_line",
        )
        .filter("violation IS NOT NULL")
    )


def track_key_violations(
    changes: DataFrame, seen_keys: StoredTable, violations: StoredTable, checkpoint: str
) -> None:
    """Upsert ``find_batch_key_violations`` results into a table, no matter how late a batch's rows arrive.

    There is no end-of-batch signal, so the key of every line must be retained. Keys are stored in the
    ``seen_keys`` table at a few bytes each, because a state store would outgrow the executors. Each micro-batch
    recomputes only the source batches it has rows for, so replays are idempotent.
    """
    lines = changes.select("batch_id", "line_no", KEY)
    seen_keys.create(lines.schema)
    violations.create(
        _with_surrogate_key(find_batch_key_violations(seen_keys.read())).schema,
        ("batch_id", "key_text"),
    )

    def process_micro_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        background_append = alongside(
            seen_keys.spark, lambda: seen_keys.append(batch_df)
        )
        with same_batches(seen_keys.read(), batch_df) as prior_df, background_append:
            violations.upsert(
                _with_surrogate_key(
                    find_batch_key_violations(batch_df.union(prior_df))
                ),
                validate=False,
            )

    work_off(lines, checkpoint, process_micro_batch)


def read_key_violations(violations: StoredTable) -> DataFrame:
    """Return the key violations recorded so far."""
    return violations.read().drop("key_text")


def _with_surrogate_key(violations: DataFrame) -> DataFrame:
    """Add ``key_text``, a non-null surrogate key that can be part of a primary key."""
    return violations.selectExpr("*", f"coalesce(string({KEY}), '') AS key_text")
