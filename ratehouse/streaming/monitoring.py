"""Change log monitoring: alerts for large corrections, hourly volumes, and revision bursts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, unix_micros

from ratehouse.functions.dates import time_bucket, utc_date, utc_hour
from ratehouse.functions.decimals import rounded_ratio, to_decimal_scale6
from ratehouse.operators.changes import filter_rate_changes
from ratehouse.operators.series import currency_date_window
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, DECIMAL_18_6, TableSpec
from ratehouse.settings import LARGE_MOVE
from ratehouse.sources.datasets import stream_table
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.batches import (
    for_each_batch,
    for_each_new_change,
    filter_unseen_changes,
)

# A change is backdated if it is committed more than this many days after its rate date.
BACKDATED_DAYS = 7

# Session gap: a burst ends after more than this many seconds without an update.
BURST_GAP_SECONDS = 30 * 60

OP_COUNT_COLUMNS = {
    "r": "snapshot_rows",
    "c": "inserts",
    "u": "updates",
    "d": "deletes",
}
HOURLY_COUNT_COLUMNS = ("changes", *OP_COUNT_COLUMNS.values(), "backdated")

CORRECTION_ALERTS = TableSpec(
    "alerts",
    "correction_alerts",
    {
        "seq": "bigint",
        "committed_at": "timestamp",
        "rate_date": "date",
        "char_code": "string",
        "old_value": DECIMAL_18_6,
        "new_value": DECIMAL_18_6,
        "ratio": DECIMAL_18_6,
    },
    key=("seq",),
    dated_by="committed_at",
)

HOURLY_CHANGES = TableSpec(
    "live",
    "hourly_changes",
    {"hour_start": "timestamp", "source_schema": "string", "source_table": "string"}
    | dict.fromkeys(HOURLY_COUNT_COLUMNS, "bigint"),
    key=("hour_start", "source_schema", "source_table"),
    dated_by="hour_start",
)

# A burst that spans several partitions may be stored as several partial bursts. `read_bursts` merges them.
BURST_PIECES = TableSpec(
    "live",
    "burst_pieces",
    {
        "char_code": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "updates": "bigint",
        "oldest_date": "date",
        "newest_date": "date",
    },
    key=("char_code", "first_at"),
    dated_by="first_at",
)


def find_large_corrections(
    changes: DataFrame, threshold: Decimal = LARGE_MOVE
) -> DataFrame:
    """Return updates that change a published value by at least `threshold`, as a fraction of the old value."""
    before = col("before_row.value")
    after = col("after_row.value")
    updates = filter_rate_changes(changes).filter(col("op") == "u")
    corrections = updates.select(
        "seq",
        "committed_at",
        *QUOTE_KEY,
        to_decimal_scale6(before).alias("old_value"),
        to_decimal_scale6(after).alias("new_value"),
    )
    ratio = rounded_ratio(col("new_value") - col("old_value"), col("old_value"))
    return corrections.withColumn("ratio", ratio).filter(
        F.abs("ratio") >= lit(threshold)
    )


def alert_corrections(
    warehouse: Warehouse,
    changes: DataFrame,
    every: str | None = None,
    threshold: Decimal = LARGE_MOVE,
) -> None:
    """Log each large correction exactly once, deduplicating against the alerts table itself."""
    alerts_table = warehouse.table(CORRECTION_ALERTS)

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        alerts_table.append(filter_unseen_changes(alerts_table, batch))

    for_each_batch(
        find_large_corrections(changes, threshold),
        warehouse,
        "alert_corrections",
        process_batch,
        every,
    )


def count_by_hour(changes: DataFrame) -> DataFrame:
    """Count changes per UTC hour and source table. The input must already be deduplicated."""
    op = col("op")
    is_backdated = (op != "r") & (
        datediff(utc_date(col("committed_at")), "rate_date") > BACKDATED_DAYS
    )
    return changes.groupBy(
        utc_hour(col("committed_at")).alias("hour_start"),
        "source_schema",
        "source_table",
    ).agg(
        count("*").alias("changes"),
        *[count_if(op == code).alias(name) for code, name in OP_COUNT_COLUMNS.items()],
        count_if(is_backdated).alias("backdated"),
    )


def count_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain hourly change counts for every source table."""

    def process_batch(new_changes: DataFrame, idempotency_key: IdempotencyKey) -> None:
        batch_counts = count_by_hour(new_changes)

        def merge_counts(existing: DataFrame) -> DataFrame:
            grouped = existing.unionByName(batch_counts).groupBy(*HOURLY_CHANGES.key)
            return grouped.agg(
                *[F.sum(name).alias(name) for name in HOURLY_COUNT_COLUMNS]
            )

        warehouse.table(HOURLY_CHANGES).rewrite(
            batch_counts, merge_counts, idempotency_key
        )

    events = changes.select(
        "seq", "committed_at", "op", "source_schema", "source_table", "rate_date"
    )
    for_each_new_change(events, warehouse, "count_changes", process_batch, every)


def burst_pieces(updates: DataFrame) -> DataFrame:
    """Pre-aggregate updates into partial bursts by currency and time bucket.

    The bucket width equals the session gap, so a bucket never spans two bursts. Even the busiest currency has at most
    48 rows per day, so a window partitioned by currency is safe from skew.
    """
    buckets = updates.groupBy(
        "char_code", time_bucket(col("committed_at"), BURST_GAP_SECONDS)
    )
    return buckets.agg(
        F.min("committed_at").alias("first_at"),
        F.max("committed_at").alias("last_at"),
        count("*").alias("updates"),
        F.min("rate_date").alias("oldest_date"),
        F.max("rate_date").alias("newest_date"),
    ).select(*BURST_PIECES.columns)


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each currency's bursts that overlap or are within the session gap of each other."""
    window = currency_date_window("first_at")
    prev_max_end = F.max(unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_micros("first_at") - prev_max_end > BURST_GAP_SECONDS * 1_000_000
    sessionized = bursts.withColumn("is_apart", exceeds_gap).withColumn(
        "burst", count_if("is_apart").over(window)
    )
    merged = sessionized.groupBy("char_code", "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("updates").alias("updates"),
        F.min("oldest_date").alias("oldest_date"),
        F.max("newest_date").alias("newest_date"),
    )
    return merged.drop("burst")


def track_bursts(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain update bursts per currency. Each batch affects only its own currencies and partitions."""
    table = warehouse.table(BURST_PIECES)

    def process_batch(new_changes: DataFrame, idempotency_key: IdempotencyKey) -> None:
        bursts = burst_pieces(new_changes)
        table.rewrite(
            bursts,
            lambda existing: merge_bursts(existing.unionByName(bursts)),
            idempotency_key,
            matching=["char_code"],
        )

    updates = (
        filter_rate_changes(changes)
        .filter(col("op") == "u")
        .select("seq", "committed_at", *QUOTE_KEY)
    )
    for_each_new_change(updates, warehouse, "track_bursts", process_batch, every)


def read_bursts(warehouse: Warehouse) -> DataFrame:
    """Read and merge the stored partial bursts. Two bursts bridged by a late update are returned as one."""
    return merge_bursts(warehouse.read(BURST_PIECES))


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the alerts for corrections of two percent or more."""
    warehouse = Warehouse.trial(spark, data_dir)
    alert_corrections(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return warehouse.read(CORRECTION_ALERTS)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change log and return the hourly change counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    count_changes(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return warehouse.read(HOURLY_CHANGES)


def stream_revision_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the update bursts, which indicate reloads or flapping quotes."""
    warehouse = Warehouse.trial(spark, data_dir)
    track_bursts(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return read_bursts(warehouse)
