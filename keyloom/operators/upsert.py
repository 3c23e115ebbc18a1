"""Upsert by key, implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keyloom.functions.sql import all_of, call, literal, quote, quote_all
from keyloom.inspection import fits_broadcast
from keyloom.operators.columns import Names, as_names, cast_to_schema, require_columns
from keyloom.operators.joins import merge_in_key_order
from keyloom.operators.keys import profile_key

_IS_CHANGED = "__changed"


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Names,
    *,
    newer_by: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Return the target with changes applied, updating existing keys and inserting new ones.

    Columns are matched by name and cast to the target's types. Nulls in a change overwrite existing values.
    Columns missing from the changes keep their value on update and are null on insert. Columns missing from
    the target raise ``SchemaError``.

    With ``newer_by``, a row is updated only if the change is at least as new on those columns (nulls lowest).
    Null or duplicate keys in the changes raise ``KeyViolationError``; pass ``validate=False`` to skip that
    scan when keys are unique by construction. The target is not shuffled if the changes can be broadcast.
    """
    key = as_names(key)
    require_columns(changes.columns, (*key, *newer_by), "the batch")
    changes = cast_to_schema(changes, target.schema)
    if validate:
        profile_key(changes, key).require_valid()
    if fits_broadcast(changes):
        return update_existing_rows(target, changes, key, newer_by).union(
            find_rows_to_insert(target, changes, key)
        )
    joined = target.join(_prefix_change_columns(changes, key), list(key), "full")
    return joined.selectExpr(
        *_upsert_column_exprs(target.columns, changes.columns, key, newer_by)
    )


def update_existing_rows(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Apply the update step of ``upsert``. Changes must have the target's types and one row per key."""
    joined = target.join(_prefix_change_columns(changes, key), list(key), "left")
    return joined.selectExpr(
        *_upsert_column_exprs(target.columns, changes.columns, key, newer_by)
    )


def find_rows_to_insert(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that ``upsert`` inserts. A semi join first filters the target's keys to those in the changes."""
    existing_keys = target.select(*quote_all(key)).join(changes, list(key), "semi")
    return target.limit(0).unionByName(
        changes.join(existing_keys, list(key), "anti"), allowMissingColumns=True
    )


def upsert_in_key_order(
    target_dfs: Sequence[DataFrame],
    changes: DataFrame,
    key: Names,
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert and sort the result by key in a single shuffle. Changes must have one row per key.

    The target is either a single table or the inner join of several tables with unique keys.
    """
    key = as_names(key)
    schema = StructType(
        list({field.name: field for df in target_dfs for field in df.schema}.values())
    )
    tables = {f"__side_{index}": df for index, df in enumerate(target_dfs)}
    in_target = all_of(f"{name} IS NOT NULL" for name in tables)
    merged = (
        merge_in_key_order(
            {
                **tables,
                "__change": _prefix_change_columns(
                    cast_to_schema(changes, schema), key
                ),
            },
            key,
        )
        .filter(f"{in_target} OR __change IS NOT NULL")
        .selectExpr(
            *quote_all(key),
            *(f"IF({in_target}, {name}, NULL) AS {name}" for name in tables),
            "__change",
        )
        .selectExpr(*quote_all(key), *(f"{name}.*" for name in tables), "__change.*")
    )
    return merged.selectExpr(
        *_upsert_column_exprs(schema.names, changes.columns, key, newer_by)
    )


def preview_upsert(
    target: DataFrame, changes: DataFrame, key: Names, carry: Sequence[str] = ()
) -> DataFrame:
    """Report what ``upsert`` would do without applying it. Changes must have one row per key.

    Returns the key, the ``carry`` columns passed through from the change, ``action`` (insert, update or
    unchanged), and the names (in target order) and count of the other columns that would change.
    """
    key = as_names(key)
    compared = [
        name
        for name in target.columns
        if name in changes.columns and name not in (*key, *carry)
    ]
    changes = cast_to_schema(changes, target.schema)

    is_new = f"old.{quote(key[0])} IS NULL"
    diff_exprs = (
        f"IF({is_new} OR NOT new.{quote(name)} <=> old.{quote(name)}, {literal(name)}, NULL)"
        for name in compared
    )
    passthrough_columns = quote_all((*key, *carry))
    return (
        changes.alias("new")
        .join(target.alias("old"), list(key), "left")
        .selectExpr(
            *(f"new.{name}" for name in passthrough_columns),
            f"{is_new} AS is_new",
            f"CAST(array_compact({call('array', diff_exprs)}) AS ARRAY<STRING>) AS differing",
        )
        .selectExpr(
            *passthrough_columns,
            "CASE WHEN is_new THEN 'insert' WHEN size(differing) > 0 THEN 'update' ELSE 'unchanged' END AS action",
            "array_join(differing, ',') AS changed_columns",
            "size(differing) AS n_changed",
        )
    )


def _change_column_alias(name: str) -> str:
    return quote(f"__new_{name}")


def _prefix_change_columns(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefix non-key columns to avoid name collisions with the target, and add a change flag."""
    aliased_exprs = (
        f"{quote(name)} AS {_change_column_alias(name)}"
        for name in changes.columns
        if name not in key
    )
    return changes.selectExpr(*quote_all(key), *aliased_exprs, f"true AS {_IS_CHANGED}")


def _upsert_column_exprs(
    target_columns: Sequence[str],
    change_columns: Sequence[str],
    key: Sequence[str],
    newer_by: Sequence[str],
) -> list[str]:
    """Return a SQL expression for each target column, to select from the target joined with its changes."""
    should_update = _IS_CHANGED
    if order := [name for name in newer_by if name not in key]:
        should_update += f" AND {call('struct', map(_change_column_alias, order))} >= {call('struct', quote_all(order))}"
    return [
        (
            f"IF({should_update}, {_change_column_alias(name)}, {quote(name)}) AS {quote(name)}"
            if name in change_columns and name not in key
            else quote(name)
        )
        for name in target_columns
    ]
