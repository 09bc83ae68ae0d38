"""Change data capture (CDC) using snapshots of the raw table and snapshot diffs instead of a transaction log.

The change log is a folder of Parquet files. Each append atomically adds a subfolder, so readers see no partial writes.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when

from ratehouse.functions.dates import run_timestamp
from ratehouse.functions.wire import wire_row
from ratehouse.operators.keyed import join_snapshots
from ratehouse.operators.numbering import get_max_id
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RATE_CHANGES,
    RAW_RATES,
    STAGE_RATES,
    WIRE_ROW_TYPE,
    TableSpec,
    ddl,
)
from ratehouse.settings import SOURCE_SCHEMA, SOURCE_TABLE, FIXED_CLOCK
from ratehouse.sources.datasets import read_table
from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.scratch import create_scratch_folder

_NON_KEY_COLUMNS = {
    name: dtype for name, dtype in QUOTE_COLUMNS.items() if name not in QUOTE_KEY
}

RATE_EVENTS = TableSpec(
    "replication",
    "rate_events",
    {
        "rate_date": "date",
        "char_code": "string",
        "op": "string",
        **{
            f"{prefix}_{name}": dtype
            for prefix in ("old", "new")
            for name, dtype in _NON_KEY_COLUMNS.items()
        },
    },
    key=QUOTE_KEY,
)


def diff_events(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two snapshots of the rates table and return insert (c), update (u) and delete (d) events."""
    changed_rows = join_snapshots(
        old_snapshot, new_snapshot, RAW_RATES.sort_key
    ).filter(~col("old").eqNullSafe(col("new")))
    op = when(col("old").isNull(), "c").when(col("new").isNull(), "d").otherwise("u")
    image_columns = [
        col(prefix)[name].alias(f"{prefix}_{name}")
        for prefix in ("old", "new")
        for name in _NON_KEY_COLUMNS
    ]
    return changed_rows.select(*QUOTE_KEY, op.alias("op"), *image_columns)


def event_quote_struct(prefix: str) -> Column:
    """Return an event's `old` or `new` quote as a struct."""
    return struct(
        *[
            name if name in QUOTE_KEY else col(f"{prefix}_{name}").alias(name)
            for name in QUOTE_COLUMNS
        ]
    )


def log_snapshot(
    raw_rates: DataFrame, log_folder: str, clock: datetime | None = None
) -> None:
    """Start or restart replication by appending every raw row to the change log as a snapshot record."""
    _append_changes(
        raw_rates,
        lit("r"),
        lit(None).cast(WIRE_ROW_TYPE),
        wire_row(struct(*QUOTE_COLUMNS)),
        log_folder,
        clock,
    )


def log_events(
    events: DataFrame, log_folder: str, clock: datetime | None = None
) -> None:
    """Append the output of `diff_events` to the change log."""
    op = col("op")
    before = when(op != "c", wire_row(event_quote_struct("old")))
    after = when(op != "d", wire_row(event_quote_struct("new")))
    _append_changes(events, op, before, after, log_folder, clock)


def read_change_log(spark: SparkSession, log_folder: str) -> DataFrame:
    return spark.read.schema(ddl(RATE_CHANGES.columns)).parquet(
        log_folder, recursiveFileLookup=True
    )


def last_seq(spark: SparkSession, log_folder: str) -> int:
    """Return the highest sequence number in the change log, or 0 if it has no records yet."""
    return (
        get_max_id(read_change_log(spark, log_folder), "seq")
        if HadoopFileSystem(spark).exists(log_folder)
        else 0
    )


def to_change_records(
    df: DataFrame, op: Column, before: Column, after: Column, committed_at: Column
) -> DataFrame:
    """Convert rows with a quote key and `seq` into change log records for the raw table."""
    source_columns = {
        "source_schema": lit(SOURCE_SCHEMA),
        "source_table": lit(SOURCE_TABLE),
    }
    columns = {
        "op": op,
        **source_columns,
        "committed_at": committed_at,
        "before_row": before,
        "after_row": after,
    }
    return df.withColumns(columns).select(*RATE_CHANGES.columns)


def append_to_change_log(log_folder: str, subfolder: str, changes: DataFrame) -> None:
    """Atomically append changes to the log as a new subfolder."""
    HadoopFileSystem(changes.sparkSession).create_folder(
        posixpath.join(log_folder, subfolder), changes.write.parquet
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial snapshot records for the raw table, with their after images flattened."""
    log_folder = f"{create_scratch_folder(spark)}/changes"
    log_snapshot(read_table(spark, data_dir, RAW_RATES), log_folder, FIXED_CLOCK)
    return read_change_log(spark, log_folder).select(
        *QUOTE_KEY,
        "seq",
        "op",
        "source_schema",
        "source_table",
        col("after_row.rate_date").alias("epoch_day"),
        *[f"after_row.{name}" for name in _NON_KEY_COLUMNS],
    )


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events that would make the staging table match the raw table exactly."""
    return diff_events(
        read_table(spark, data_dir, STAGE_RATES), read_table(spark, data_dir, RAW_RATES)
    )


def _append_changes(
    df: DataFrame,
    op: Column,
    before: Column,
    after: Column,
    log_folder: str,
    clock: datetime | None,
) -> None:
    # Each key occurs once, so sequence numbers need only be unique and above the log's maximum. This avoids a shuffle.
    with_seq = df.withColumn(
        "seq", monotonically_increasing_id() + last_seq(df.sparkSession, log_folder) + 1
    )
    append_to_change_log(
        log_folder,
        uuid.uuid4().hex,
        to_change_records(with_seq, op, before, after, run_timestamp(clock)),
    )
