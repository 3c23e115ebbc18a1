"""Daily point-in-time snapshots of a keyed table."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.errors import TableNotFoundError
from keyloom.functions.numeric import all_zero
from keyloom.functions.sql import literals, quote_all
from keyloom.operators.changes import latest_per_key
from keyloom.operators.columns import Names, as_names, cast_to_schema
from keyloom.operators.upsert import upsert
from keyloom.plans.changes import REJECTED_CHANGES, compute_net_changes
from keyloom.schemas import CHANGE_ORDER, CHANGES_SCHEMA, KEY, MEASURES, to_struct_type
from keyloom.sources.uploads import dated_between
from keyloom.storage.filesystem import join_path
from keyloom.storage.quarantine import Quarantine
from keyloom.storage.table import StoredTable

# Maps each processed date to a fingerprint of the changes it was last computed from.
_FINISHED_DATES_PROPERTY = "finished_dates"
_INTRADAY_ORDER = tuple(name for name in CHANGE_ORDER if name != "batch_date")


class DailyHistory:
    """Daily versions of a table, stored as a base snapshot plus each day's net changes.

    Storing only changed rows avoids a full copy of the table per day. Days are independent of each other,
    so many can be added in one pass and any of them can be reprocessed.
    """

    def __init__(
        self, days: StoredTable, key: Names = KEY, measures: Sequence[str] = MEASURES
    ):
        self.days = days
        self.base = StoredTable(days.spark, join_path(days.path, "base"))
        self.key = as_names(key)
        self.measures = measures

    def start(self, base: DataFrame) -> None:
        """Initialize the history with a base snapshot, unless it is already initialized."""
        if not self.base.exists():
            self.base.replace(base, self.key)
        order_fields = [
            field
            for field in to_struct_type(CHANGES_SCHEMA)
            if field.name in CHANGE_ORDER
        ]
        self.days.create(
            StructType(
                [
                    *(self.base.schema[name] for name in (*self.key, *self.measures)),
                    *order_fields,
                ]
            )
        )

    def finished_dates(self) -> list[datetime.date]:
        """Return the processed dates in ascending order."""
        return sorted(
            map(
                datetime.date.fromisoformat,
                self.days.version().notes.get(_FINISHED_DATES_PROPERTY, {}),
            )
        )

    def advance(
        self, changes: DataFrame, quarantine: Quarantine, days_per_commit: int = 7
    ) -> None:
        """Add a version for each new date and reprocess the dates whose fingerprint has changed.

        ``changes`` may be the full feed or an increment. An interrupted run resumes from its last commit.
        Reprocessing is recorded as a separate run in the quarantine.
        """
        processed = dict(self.days.version().notes.get(_FINISHED_DATES_PROPERTY, {}))
        pending = sorted(
            _compute_daily_fingerprints(changes).items() - processed.items()
        )
        for start in range(0, len(pending), days_per_commit):
            fingerprints = dict(pending[start : start + days_per_commit])
            processed |= fingerprints
            batch = changes.filter(
                F.col("batch_date").isin(
                    list(map(datetime.date.fromisoformat, fingerprints))
                )
            )
            latest, rejected = compute_net_changes(
                batch, (*self.key, "batch_date"), self.days.schema, _INTRADAY_ORDER
            )
            sorted_df = cast_to_schema(latest, self.days.schema).sortWithinPartitions(
                "batch_date"
            )
            with quarantine.for_run("_".join(pending[start])).keeping(
                REJECTED_CHANGES, rejected
            ):
                self.days.append(sorted_df, {_FINISHED_DATES_PROPERTY: dict(processed)})

    def as_of(self, day: datetime.date) -> DataFrame:
        """Return the full snapshot with all changes up to and including ``day`` applied."""
        processed_dates = self.finished_dates()
        if not processed_dates or day > processed_dates[-1]:
            raise TableNotFoundError(
                f"the history in {self.days} has not reached {day}"
            )
        latest = latest_per_key(
            dated_between(self.days.read(), None, day), self.key, CHANGE_ORDER
        )
        return upsert(
            self.base.read(), latest.drop(*CHANGE_ORDER), self.key, validate=False
        )

    def summary(self) -> DataFrame:
        """Count inserted keys, updated keys, total rows and all-zero rows for each processed date."""
        metrics = ("n_inserted", "n_updated", "n_more_zero")
        date_literals = literals(day.isoformat() for day in self.finished_dates())
        date_spine = self.days.spark.sql(
            f"SELECT explode(CAST(array({date_literals}) AS ARRAY<DATE>)), 0, 0, 0"
        )
        per_date = (
            self._effects()
            .union(date_spine)
            .groupBy("batch_date")
            .agg(*(F.sum(c).alias(c) for c in metrics))
        )
        # The unpartitioned window has only one row per day. The base snapshot has a null date and sorts first.
        running_window = Window.orderBy("batch_date")
        return per_date.select(
            "batch_date",
            "n_inserted",
            "n_updated",
            F.sum("n_inserted").over(running_window).alias("n_rows"),
            F.sum("n_more_zero").over(running_window).alias("n_zero_rows"),
        ).filter("batch_date IS NOT NULL")

    def _effects(self) -> DataFrame:
        """Compute the count deltas for each base row and net change. There is at most one per key and day."""
        key_cols = quote_all(self.key)
        zero_flag = f"int({all_zero(self.measures)}) AS zero"
        revisions = self.days.read().selectExpr(*key_cols, *CHANGE_ORDER, zero_flag)
        daily = latest_per_key(revisions, (*self.key, "batch_date"), _INTRADAY_ORDER)
        base = self.base.read().selectExpr(
            *key_cols, "CAST(NULL AS DATE) AS batch_date", zero_flag
        )
        states = base.union(daily.select(*key_cols, "batch_date", "zero"))
        key_window = Window.partitionBy(*key_cols).orderBy("batch_date")
        return states.withColumn("before", F.lag("zero").over(key_window)).selectExpr(
            "batch_date",
            "int(before IS NULL) AS n_inserted",
            "int(before IS NOT NULL) AS n_updated",
            "zero - coalesce(before, 0) AS n_more_zero",
        )


def _compute_daily_fingerprints(changes: DataFrame) -> dict[str, str]:
    """Hash each date's rows for change detection. Only the ordering columns are read."""
    hash_sum = f"sum(CAST(xxhash64({', '.join(_INTRADAY_ORDER)}) AS DECIMAL(28)))"
    per_date = changes.groupBy("batch_date").agg(
        F.expr(f"left(sha1(count(*) || ' ' || {hash_sum}), 16)")
    )
    return {day.isoformat(): fingerprint for day, fingerprint in per_date.collect()}
