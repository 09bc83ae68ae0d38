"""Joins to a lookup table with one row per join key, where the other side may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import NumericType

from ratehouse.operators.execution import get_shuffle_partitions

# Maximum size of a table that is broadcast to the executors.
MAX_BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join on keys salted with the hash of `salt_by`, distributing hot keys across partitions.

    Each row of `table` is replicated only for the salts that occur with its key, so a rare key needs just one copy.
    `rows` is scanned twice, the first time only for its keys.
    """
    salt_column = "_" * max(map(len, [*rows.columns, *table.columns])) + "salt"
    salted_rows = rows.withColumn(
        salt_column, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows)))
    )
    salted_table = salted_rows.select(*on, salt_column).distinct().join(table, list(on))
    return salted_rows.join(salted_table, [*on, salt_column], how).drop(salt_column)


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan the table and check whether its estimated in-memory size is at most `max_bytes`."""
    row_bytes = lit(_FIELD_BYTES * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(
                octet_length(table[field.name].cast("string")), lit(0)
            )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table fits in `max_bytes`. Intended for joins without key skew."""
    return broadcast(table) if fits_broadcast(table, max_bytes) else table


def choose_join_strategy(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[..., DataFrame]:
    """Return the join function for this table or any smaller one: broadcast if it fits, otherwise `salted_join`."""
    return _broadcast_join if fits_broadcast(table, max_bytes) else salted_join


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to `table`, broadcasting it if small to avoid shuffling `rows` and salting the keys otherwise."""
    return choose_join_strategy(table, max_bytes)(rows, table, on, salt_by)


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], _: object, how: str = "left"
) -> DataFrame:
    return rows.join(broadcast(table), list(on), how)
