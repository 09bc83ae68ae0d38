"""Skew-tolerant window functions over ordered groups that may be too large for a single task.

A window processes each group in one task. That is the cheapest plan until a hot key dominates, such as a frequently
updated quote in a change log. In that case the rows are range-partitioned into even slices by key and order, the
window runs per slice, and state from preceding slices is joined in from a table with one or two rows per slice.

In both plans the partition count scales with the row count, so the data each task sorts and aggregates stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
)

from ratehouse.operators.execution import get_shuffle_partitions
from ratehouse.sources.scratch import materialize

# A group with fewer rows than this is never worth splitting across partitions.
HOT_KEY_ROWS = 50_000

# Approximate row limit per task. Spark sizes partitions by compressed bytes, which greatly understates these rows.
TASK_ROWS = 400_000


def has_hot_key(
    rows: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> bool:
    """Estimate whether any key's row count exceeds both `hot_rows` and the average partition size."""
    return _estimate_skew_and_partitions(rows, key, hot_rows)[0]


def deduplicate_within_groups(
    rows: DataFrame, key: Sequence[str], order_by: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate rows on `order_by` within each group, ahead of an aggregation by `key`.

    Normally both steps share a single shuffle by key. With a hot key, each step gets its own shuffle with map-side
    partial aggregation.
    """
    is_skewed, num_partitions = _estimate_skew_and_partitions(rows, key, hot_rows)
    if is_skewed:
        return rows.distinct()
    return (
        OrderedGroups(
            _repartition_by_key(rows, key, num_partitions), tuple(key), order_by
        )
        .with_previous()
        .rows.drop("previous")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null `key` and sorted by the `order` column. Rows that tie in a group are duplicates."""

    rows: DataFrame
    key: tuple[str, ...]
    order: str
    split_keys: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order_by: str,
        hot_rows: int = HOT_KEY_ROWS,
    ) -> OrderedGroups:
        """Partition the rows by key, or range-partition them into slices if there is a hot key."""
        is_skewed, num_partitions = _estimate_skew_and_partitions(rows, key, hot_rows)
        if not is_skewed:
            return cls(
                _repartition_by_key(rows, key, num_partitions), tuple(key), order_by
            )
        partitioned = rows.distinct().repartitionByRange(
            max(num_partitions, get_shuffle_partitions(rows)), *key, order_by
        )
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        # Only the last key of a slice can continue in the next one.
        boundary_keys = (
            sliced.groupBy("_slice")
            .agg(F.max(struct(*key)).alias("key"))
            .select("key.*")
        )
        return cls(
            _repartition_by_key(sliced, [*key, "_slice"], num_partitions),
            tuple(key),
            order_by,
            boundary_keys,
        )

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Deduplicate and add the struct `previous`: the prior row's order and `columns`, null for the first row."""
        row_struct = struct(self.order, *columns)
        lagged = self.rows.withColumn("previous", lag(row_struct).over(self._window()))
        deduplicated = lagged.filter(
            ~col("previous")[self.order].eqNullSafe(col(self.order))
        )
        return self._across_slices(
            deduplicated, "previous", F.max(row_struct), last, coalesce
        )

    def with_running_count(self, name: str, condition: Column) -> OrderedGroups:
        """Add a per-group running count of rows that match `condition`, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self.rows.withColumn(name, count_if(condition).over(running_window))
        return self._across_slices(
            rows,
            name,
            count_if(condition),
            F.sum,
            lambda count, offset: count + coalesce(offset, lit(0)),
        )

    def _window(self) -> WindowSpec:
        partition_columns = (
            self.key if self.split_keys is None else (*self.key, "_slice")
        )
        return Window.partitionBy(*partition_columns).orderBy(self.order)

    def _across_slices(
        self,
        rows: DataFrame,
        name: str,
        slice_aggregate: Column,
        accumulate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Combine the per-slice column `name` with the accumulated aggregates of the group's preceding slices."""
        if self.split_keys is None:
            return replace(self, rows=rows)
        slice_key = [*self.key, "_slice"]
        preceding_window = (
            Window.partitionBy(*self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = (
            self.rows.join(broadcast(self.split_keys), list(self.key), "left_semi")
            .groupBy(*slice_key)
            .agg(slice_aggregate.alias("_summary"))
            .select(
                *slice_key,
                accumulate("_summary").over(preceding_window).alias("_carried"),
            )
        )
        joined = rows.join(broadcast(prefix_aggregates), slice_key, "left")
        return replace(
            self,
            rows=joined.withColumn(name, combine(col(name), col("_carried"))).drop(
                "_carried"
            ),
        )


def _estimate_skew_and_partitions(
    rows: DataFrame, key: Sequence[str], hot_rows: int
) -> tuple[bool, int]:
    """Estimate whether there is a hot key and how many partitions of `TASK_ROWS` rows are needed.

    The estimates only select between equivalent plans, so a sample of the keys is enough.
    """
    fraction = min(1.0, 100 / hot_rows)
    key_counts = rows.select(*key).sample(fraction, seed=0).groupBy(*key).count()
    max_count, total_count = key_counts.agg(F.max("count"), F.sum("count")).first()
    if total_count is None:
        return False, 0
    num_partitions = math.ceil(total_count / fraction / TASK_ROWS)
    return (
        max_count
        > max(
            hot_rows * fraction,
            total_count / max(num_partitions, get_shuffle_partitions(rows)),
        ),
        num_partitions,
    )


def _repartition_by_key(
    rows: DataFrame, key: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by key into at least `min_partitions`, unless Spark's default shuffle already produces enough."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if min_partitions <= min(num_cores, get_shuffle_partitions(rows)):
        return rows
    return rows.repartition(math.ceil(min_partitions / num_cores) * num_cores, *key)
