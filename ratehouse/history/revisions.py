"""Quote history derived from the change log: latest state, versions and point-in-time values.

The log has at-least-once delivery, may be out of order, and can be heavily skewed toward a single quote.
`operators.ordered_groups` handles the deduplication, ordering and skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ratehouse.functions.dates import parse_timestamp, utc_day_start
from ratehouse.functions.decimals import to_decimal_scale6
from ratehouse.operators.changes import is_delete, is_write, filter_rate_changes
from ratehouse.operators.keyed import get_latest_per_key
from ratehouse.operators.ordered_groups import (
    HOT_KEY_ROWS,
    OrderedGroups,
    deduplicate_within_groups,
)
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, TableSpec
from ratehouse.settings import ALERT_DELAY
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

COMPACTED_CHANGES = TableSpec(
    "replication",
    "compacted_changes",
    {
        "rate_date": "date",
        "char_code": "string",
        "seq": "bigint",
        "op": "string",
        "committed_at": "timestamp",
        "nominal": "int",
        "name": "string",
        "value": "double",
        "writes": "bigint",
        "deleted_at_source": "boolean",
    },
    key=QUOTE_KEY,
)


def last_writes(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return each quote's latest write, its write count, and whether it was later deleted at the source."""
    state_columns = [
        "seq",
        "op",
        "committed_at",
        "after_row.nominal",
        "after_row.name",
        "after_row.value",
    ]
    events = changes.filter(is_write() | is_delete()).select(*QUOTE_KEY, *state_columns)
    write_seq = when(~is_delete(), col("seq"))
    by_quote = deduplicate_within_groups(events, QUOTE_KEY, "seq", hot_rows).groupBy(
        *QUOTE_KEY
    )
    quotes = by_quote.agg(
        max_by(struct(*events.drop(*QUOTE_KEY).columns), write_seq).alias("last"),
        count(write_seq).alias("writes"),
        (F.max("seq") > F.max(write_seq)).alias("deleted_at_source"),
    )
    return quotes.filter("writes > 0").select(
        *QUOTE_KEY, "last.*", "writes", "deleted_at_source"
    )


def quote_versions(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Group a quote's consecutive writes with the same value and nominal into versions, with end time and reason."""
    events = changes.filter(is_write() | is_delete()).select(
        *QUOTE_KEY,
        "seq",
        "committed_at",
        (~is_delete()).alias("is_write"),
        "after_row.value",
        "after_row.nominal",
    )
    is_write_event = col("is_write")
    follows_write = col("previous.is_write").eqNullSafe(True)
    is_unchanged = (
        is_write_event
        & follows_write
        & expr("value <=> previous.value AND nominal <=> previous.nominal")
    )
    numbered_df = (
        OrderedGroups.of(events, QUOTE_KEY, "seq", hot_rows)
        .with_previous("is_write", "value", "nominal")
        .with_running_count("versions", is_write_event & ~is_unchanged)
        .rows
    )
    # A change event can belong to one version and close another: a correction does both.
    current_version = when(is_write_event, col("versions"))
    closed_version = when(
        follows_write & ~is_unchanged, col("versions") - is_write_event.cast("int")
    )
    exploded_df = numbered_df.select(
        "*", posexplode(array(current_version, closed_version)).alias("role", "version")
    )
    in_version = col("role") == 0
    closes_version = col("role") == 1
    write_seq = when(in_version, col("seq"))
    is_corrected = F.max(when(closes_version, is_write_event))
    versions = (
        exploded_df.filter(col("version").isNotNull())
        .groupBy(*QUOTE_KEY, "version")
        .agg(
            min_by("value", write_seq).alias("value"),
            min_by("nominal", write_seq).alias("nominal"),
            count(write_seq).alias("writes"),
            F.min(write_seq).alias("first_seq"),
            min_by("committed_at", write_seq).alias("valid_from"),
            F.max(when(closes_version, col("committed_at"))).alias("valid_to"),
            when(is_corrected, "correction")
            .when(~is_corrected, "delete")
            .alias("ended_by"),
        )
    )
    return versions.withColumn("version", col("version").cast("int"))


def values_known_after(
    changes: DataFrame, delay: timedelta = ALERT_DELAY, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return each quote's committed value as of `delay` after midnight UTC on its rate date, and its final value."""
    cutoff = utc_day_start(col("rate_date"), delay)
    events = changes.select(
        *QUOTE_KEY,
        "seq",
        (col("committed_at") <= cutoff).alias("in_time"),
        when(~is_delete(), col("after_row.value")).alias("value"),
    )
    known_seq = when(col("in_time"), col("seq"))
    by_quote = deduplicate_within_groups(events, QUOTE_KEY, "seq", hot_rows).groupBy(
        *QUOTE_KEY
    )
    quotes = by_quote.agg(
        F.max(known_seq).alias("known_seq"),
        max_by("value", known_seq).alias("known_value"),
        max_by("value", "seq").alias("final_value"),
        count_if(~col("in_time")).alias("later_changes"),
    )
    return quotes.withColumn(
        "differs", ~col("known_value").eqNullSafe(col("final_value"))
    )


def table_as_of(changes: DataFrame, as_of: Column) -> DataFrame:
    """Reconstruct the source table from changes committed by `as_of`, with the `seq` that wrote each row."""
    committed_df = changes.filter(
        (col("committed_at") <= as_of) & (is_write() | is_delete())
    )
    latest_df = get_latest_per_key(
        committed_df.select(*QUOTE_KEY, "seq", "op", "after_row"), QUOTE_KEY, ["seq"]
    )
    after_row = col("after_row")
    return latest_df.filter(~is_delete()).select(
        *QUOTE_KEY,
        *[after_row[name].alias(name) for name in ("num_code", "nominal", "name")],
        to_decimal_scale6(after_row["value"]).alias("value"),
        parse_timestamp(after_row["load_dttm"]).alias("load_dttm"),
        "seq",
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to each quote's latest write and store it. Deleted quotes are kept, as in the replica."""
    compacted_df = last_writes(
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    )
    return Warehouse.trial(spark, data_dir).store(COMPACTED_CHANGES, compacted_df)


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each quote in the change log, with its validity period."""
    return quote_versions(
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    )


def rates_known_at_alert_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's value as of the morning alert run, and whether it changed afterwards."""
    return values_known_after(
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    )


def restore_raw_rates(
    spark: SparkSession, data_dir: str, rollback_interval: timedelta = timedelta(days=1)
) -> DataFrame:
    """Rebuild raw from the change log as of `rollback_interval` before the last commit, e.g. after a bad load."""
    changes = filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    last_commit_micros = changes.select(F.max(unix_micros("committed_at"))).scalar()
    return table_as_of(
        changes,
        timestamp_micros(
            last_commit_micros - rollback_interval // timedelta(microseconds=1)
        ),
    )
