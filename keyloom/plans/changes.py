"""Jobs that apply typed change records to a table with a primary key."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keyloom.operators import batches
from keyloom.operators.changes import (
    ValidationResult,
    compact_changes,
    latest_per_key,
    validate_changes,
)
from keyloom.operators.columns import Names, keep_columns, require_columns
from keyloom.operators.upsert import preview_upsert, upsert
from keyloom.schemas import CHANGE_ORDER, KEY, MEASURES
from keyloom.sources import fixed_width
from keyloom.sources.uploads import dated_between
from keyloom.storage.quarantine import Quarantine
from keyloom.storage.scratch import materialized
from keyloom.storage.target import Target, require_key

REJECTED_CHANGES = "rejected_changes"
REFUSED_BATCHES = "refused_batches"
REJECTED_LINES = "rejected_lines"


def compute_net_changes(
    changes: DataFrame,
    key: Names,
    schema: StructType,
    order: Sequence[str] = CHANGE_ORDER,
    required: Names = (),
) -> ValidationResult:
    """Return the latest valid change per key, and the changes that fail validation against the target schema.

    Any ``order`` columns missing from the target schema are dropped from the accepted rows.
    """
    require_columns(
        schema.names,
        (name for name in changes.columns if name not in order),
        "the target",
    )
    accepted, rejected = validate_changes(changes, key, schema, required)
    columns_to_drop = [name for name in order if name not in schema.names]
    return ValidationResult(
        latest_per_key(accepted, key, order).drop(*columns_to_drop), rejected
    )


def upsert_latest(target: Target, latest: DataFrame, order: Sequence[str]) -> None:
    """Upsert changes that are already deduplicated to the latest row per key by ``order``.

    The ``order`` columns are stored only if the target has them. If it has all of them, stale changes never
    overwrite newer rows, so the upsert is idempotent and changes can be applied out of order.
    """
    target_columns = target.schema.names
    columns_to_drop = [name for name in order if name not in target_columns]
    target.upsert(
        latest.drop(*columns_to_drop),
        newer_by=() if columns_to_drop else order,
        validate=False,
    )


def apply_changes(
    changes: DataFrame,
    target: Target,
    quarantine: Quarantine,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = CHANGE_ORDER,
    required: Names = (),
) -> None:
    """Upsert the latest valid change per key in a single commit.

    If ``columns`` is given, only those, the key and the ``order`` columns are used. Changes with a null key,
    a null in a ``required`` column or a numeric value out of range for its column are quarantined.
    """
    key = require_key(target)
    if columns is not None:
        changes = keep_columns(changes, (*key, *columns, *order))
    latest, rejected = compute_net_changes(changes, key, target.schema, order, required)
    with quarantine.keeping(REJECTED_CHANGES, rejected):
        upsert_latest(target, latest, order)


def apply_strict_batches(
    changes: DataFrame,
    target: Target,
    quarantine: Quarantine,
    columns: Sequence[str] = MEASURES,
) -> None:
    """Upsert batches in arrival order, rejecting an entire batch if it contains any invalid key or value."""
    key = require_key(target)
    with materialized(
        batches.validate_batches(changes, key, columns, target.schema)
    ) as statuses:
        accepted = batches.get_applied_rows(
            keep_columns(changes, ("batch_id", *key, *columns)), statuses
        )
        with quarantine.keeping(
            REFUSED_BATCHES, batches.get_rejected_rows(changes, statuses)
        ):
            upsert_latest(
                target,
                latest_per_key(accepted, key, batches.ARRIVAL_ORDER),
                batches.ARRIVAL_ORDER,
            )


def write_run_log(
    changes: DataFrame,
    target: DataFrame,
    log: Target,
    key: Names = KEY,
    columns: Sequence[str] = MEASURES,
) -> None:
    """Write a log of whether ``apply_strict_batches`` would apply each batch, and its effect on the target."""
    with materialized(
        batches.validate_batches(changes, key, columns, target.schema)
    ) as statuses:
        log.replace(
            batches.build_run_log(changes, statuses, target, key),
            "batch_id",
            validate=False,
        )


def apply_fixed_width(
    lines: DataFrame, target: Target, quarantine: Quarantine, columns: Sequence[str]
) -> None:
    """Upsert fixed-width records, inferring a layout per file. Later files and lines take precedence."""
    (key,) = require_key(target)
    order = ("file_id", "line_no")
    with materialized(fixed_width.infer_layouts(lines)) as layouts:
        accepted, rejected = fixed_width.fixed_width_changes(
            lines, layouts, key, columns
        )
        with quarantine.keeping(REJECTED_LINES, rejected):
            upsert_latest(target, latest_per_key(accepted, key, order), order)


def dry_run(changes: DataFrame, target: DataFrame, key: Names = KEY) -> DataFrame:
    """Preview the effect of ``apply_changes`` per key, including the batch date of the latest valid change."""
    with_date = _ensure_batch_date(target)
    return preview_upsert(
        with_date,
        compute_net_changes(changes, key, with_date.schema).accepted,
        key,
        carry=["batch_date"],
    )


def restore_as_of(
    as_of_date: datetime.date | None,
    base: DataFrame,
    changes: DataFrame,
    target: Target,
    key: Names = KEY,
) -> None:
    """Write a point-in-time snapshot from ``base`` and changes dated up to ``as_of_date``, regardless of arrival time.

    ``batch_date`` records when each row was last upserted, and is null for untouched base rows.
    """
    with_date = _ensure_batch_date(base)
    latest = compute_net_changes(
        dated_between(changes, None, as_of_date), key, with_date.schema
    ).accepted
    target.replace(upsert(with_date, latest, key, validate=False), key, validate=False)


def compact_batches(
    changes: DataFrame,
    schema: StructType,
    output_table: Target,
    quarantine: Quarantine,
    key: Names = KEY,
) -> None:
    """Compact multiple batches into one that has the same effect on a table with the given schema.

    Keeps the latest change per key, unrounded, with its ordering columns and ``n_changes``.
    """
    accepted, rejected = validate_changes(changes, key, schema)
    with quarantine.keeping(REJECTED_CHANGES, rejected):
        output_table.replace(
            compact_changes(accepted, key, CHANGE_ORDER, ("batch_id", "line_no")),
            key,
            validate=False,
        )


def _ensure_batch_date(df: DataFrame) -> DataFrame:
    return (
        df
        if "batch_date" in df.columns
        else df.selectExpr("*", "CAST(NULL AS DATE) AS batch_date")
    )
