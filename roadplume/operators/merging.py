"""Upsert incoming records into an existing table.

Each merge adds an ``origin`` column: ``kept``, ``updated`` or ``inserted``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.functions.formulas import quoted
from roadplume.operators.joins import copartition

_FEW_CHANGES = 100_000


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` of the latest record per key by ``order_cols``; nulls sort lowest."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("winner")
    return df.groupBy(*key).agg(latest).select(*key, "winner.*")


def replace_rows(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` (one row per key), replacing all ``target`` rows with a matching key.

    The target table is not shuffled if the changed keys are few enough to broadcast.
    """
    key = list(key)
    if changes.count() <= _FEW_CHANGES:
        changed_keys = changes.select(*key).hint("broadcast")
    else:
        target, changes = copartition(key, target, changes)
        changed_keys = changes.select(*key).hint("merge")
    unchanged_df = target.join(changed_keys, key, "left_anti").withColumn(
        "origin", F.lit("kept")
    )
    matched_keys = target.select(*key).join(changed_keys, key).distinct()
    upserts = changes.join(
        matched_keys.withColumn("origin", F.lit("updated")), key, "left"
    )
    return unchanged_df.unionByName(upserts.fillna("inserted", "origin"))


def upsert_columns(
    target: DataFrame, changes: DataFrame, key: str, keep_if_null: Collection[str] = ()
) -> DataFrame:
    """Upsert the columns present in ``changes``. Both tables must have one row per ``key``.

    Other columns keep their existing values and are null for inserted rows. Nulls in ``changes``
    overwrite existing values, except in the ``keep_if_null`` columns.
    """

    def build_merge_sql(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        if name not in changes.columns:
            return old
        if name == key or name in keep_if_null:
            return f"coalesce({new}, {old}) AS {quoted(name)}"
        return f"IF(new.{key} IS NULL, {old}, {new}) AS {quoted(name)}"

    origin = f"""CASE WHEN new.{key} IS NULL THEN 'kept'
                      WHEN old.{key} IS NULL THEN 'inserted' ELSE 'updated' END AS origin"""
    joined_df = target.alias("old").join(
        changes.alias("new"), F.expr(f"old.{key} = new.{key}"), "full"
    )
    return joined_df.selectExpr(
        *[build_merge_sql(name) for name in target.columns if name != "origin"], origin
    )
