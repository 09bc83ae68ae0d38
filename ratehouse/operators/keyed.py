"""Operators for keyed tables: latest-row deduplication, upserts and snapshot comparison."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, struct, when


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the `order_by` columns.

    Spark also applies the rank filter before the shuffle, so each task emits only one row for a hot key.
    """
    window = Window.partitionBy(*key).orderBy(*[desc(column) for column in order_by])
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_by_seq(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest `seq` per key. Numeric and date columns use hash aggregation, avoiding a sort."""
    latest_values = [
        max_by(column, "seq").alias(column)
        for column in changes.columns
        if column not in key
    ]
    return changes.groupBy(*key).agg(*latest_values)


def upsert_rows(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str] = (),
    inherited: Collection[str] = (),
) -> DataFrame:
    """Upsert `updates`, which must have unique keys, into `target`.

    With `version_columns`, an update applies only if its version is higher than the target row's. Update versions must
    be non-null, so an unversioned target row is always updated. A null in an `inherited` column keeps the target value.
    """
    old, new = col("old"), col("new")
    should_update = new.isNotNull()
    if version_columns:
        # Structs are compared field by field, with nulls ordered first.
        should_update &= struct(*[new[name] for name in version_columns]) > struct(
            *[old[name] for name in version_columns]
        )

    def merge_column(name: str) -> Column:
        should_overwrite = (
            should_update & new[name].isNotNull()
            if name in inherited
            else should_update
        )
        return when(should_overwrite, new[name]).otherwise(old[name]).alias(name)

    return join_snapshots(target, updates, key).select(
        *key, *[merge_column(name) for name in target.columns if name not in key]
    )


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on `key`. Structs `old` and `new` hold the non-key columns, or null if absent."""
    value_columns = [column for column in new_df.columns if column not in key]
    before = old_df.select(*key, struct(*value_columns).alias("old"))
    after = new_df.select(*key, struct(*value_columns).alias("new"))
    return before.join(after, list(key), "full")
