"""Filters and predicates for the CDC log. Operation codes are r (snapshot), c (insert), u (update) and d (delete)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ratehouse.functions.decimals import fits_decimal_scale6
from ratehouse.settings import SOURCE_SCHEMA, SOURCE_TABLE

WRITE_OPS = ("r", "c", "u")


def filter_rate_changes(changes: DataFrame) -> DataFrame:
    """Keep only change events for the raw rates table, as the log also contains other tables."""
    return changes.filter(
        (col("source_schema") == SOURCE_SCHEMA) & (col("source_table") == SOURCE_TABLE)
    )


def is_delete() -> Column:
    return col("op") == "d"


def is_write() -> Column:
    """Check whether the event is a snapshot, insert or update with a non-null after image."""
    return col("op").isin(*WRITE_OPS) & col("after_row").isNotNull()


def is_storable_write() -> Column:
    """Check whether the event writes a value that fits the target tables' decimal type."""
    return col("op").isin(*WRITE_OPS) & fits_decimal_scale6(col("after_row.value"))
