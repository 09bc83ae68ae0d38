"""Sequential ID assignment in a given sort order, replacing a database sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from ratehouse.sources.scratch import materialize

# Up to this many rows, a single-partition sort is faster than setting up a range shuffle.
ONE_TASK_ROWS = 50_000


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the highest ID in use, or 0 if there are no rows."""
    return rows.agg(F.max(column)).first()[0] or 0


def assign_sequential_ids(
    rows: DataFrame, count: int, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add the ID column `name`, starting at `after` + 1 and sorted by `order_by`, which must uniquely identify rows.

    `count` is the row count and determines the strategy. Large inputs are range-partitioned, and each partition is
    numbered independently, offset by the total row count of the preceding partitions.
    """
    start_id = lit(after + 1).cast("bigint")
    if count <= ONE_TASK_ROWS:
        return rows.withColumn(
            name, start_id + row_number().over(Window.orderBy(*order_by)) - 1
        )

    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # These IDs are consecutive within a partition. Materialise them so they stay stable across task retries.
    position_columns = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_columns))
    # One row per shuffle partition.
    partition_sizes = indexed_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = partition_sizes.select(
        "_range", (start_id + preceding_count - col("first_id")).alias("_shift")
    )
    return indexed_df.join(broadcast(offsets), "_range").select(
        *rows.columns, expr("_id + _shift").alias(name)
    )
