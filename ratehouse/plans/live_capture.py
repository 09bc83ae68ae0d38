"""Live change data capture (CDC): log every ingestion write to the raw table, publish it and apply it to stage.

Only written rows are propagated. There are no snapshots or diffs, so a run's cost scales with the volume of new data.
"""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    date_from_unix_date,
    from_json,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ratehouse.functions.dates import run_timestamp
from ratehouse.functions.decimals import to_decimal_scale6
from ratehouse.functions.wire import wire_row
from ratehouse.operators.execution import cached
from ratehouse.operators.lookups import fits_broadcast
from ratehouse.operators.numbering import assign_sequential_ids
from ratehouse.operators.ordered_groups import OrderedGroups
from ratehouse.plans import capture, ingest
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RATE_CHANGES,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
    TableSpec,
    ddl,
)
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.datasets import stream_files
from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.publish import encode_changes, publish_to_folder
from ratehouse.streaming.replicate import replicate_topic

BATCH_DOCUMENTS = 1_000_000

# Checkpoint of the latest batch's documents and load time. A restart completes this exact batch before the next one.
CAPTURE_BATCH = TableSpec(
    "replication",
    "capture_batch",
    {"fetch_id": "bigint", "rate_date": "date", "load_dttm": "timestamp"},
)


def run_capture(
    warehouse: Warehouse,
    log_folder: str,
    topic_folder: str,
    clock: datetime | None = None,
    batch_documents: int = BATCH_DOCUMENTS,
) -> None:
    """Ingest pending documents into the raw table and replicate the changes to stage via the change log and topic.

    Safe to rerun after an interruption at any point: no change is lost or duplicated.
    """
    spark = warehouse.spark
    HadoopFileSystem(spark).ensure_folder(log_folder)
    ingest_with_capture(warehouse, log_folder, clock, batch_documents)
    records = encode_changes(stream_files(spark, log_folder, RATE_CHANGES))
    publish_to_folder(records, topic_folder, warehouse.progress_path("publish"))
    replicate_topic(warehouse, stream_files(spark, topic_folder, TOPIC_RECORDS))


def ingest_with_capture(
    warehouse: Warehouse,
    log_folder: str,
    clock: datetime | None = None,
    batch_documents: int = BATCH_DOCUMENTS,
) -> None:
    """Ingest all pending documents in `fetch_id` order, in batches of about `batch_documents`, logging every write."""
    batch_table = warehouse.table(CAPTURE_BATCH)
    load_time = run_timestamp(clock)
    while True:
        idempotency_key = IdempotencyKey("capture", str(batch_table.version()))
        if batch_table.exists() and not warehouse.table(ingest.INGESTED_DOCUMENTS).has(
            idempotency_key
        ):
            _load_batch(warehouse, batch_table.read(), log_folder, idempotency_key)
        pending_df = ingest.find_pending_fetches(warehouse)
        if not (pending_count := pending_df.count()):
            return
        # Use a percentile to find the batch boundary without shuffling all pending IDs into a single task.
        batch_fraction = min(1.0, batch_documents / pending_count)
        (max_fetch_id,) = pending_df.agg(
            percentile_approx("fetch_id", batch_fraction, round(100 / batch_fraction))
        ).first()
        batch_table.replace(
            pending_df.filter(col("fetch_id") <= max_fetch_id).withColumn(
                "load_dttm", load_time
            )
        )


def build_changes_from_writes(
    raw_df: DataFrame, writes: DataFrame, after_seq: int
) -> DataFrame:
    """Build one change record per raw row in `writes`, sequenced by `fetch_id` and then `position`.

    The before image is the previous write for the same key, or the key's row in `raw_df` for its first write.
    """
    sequenced_df = assign_sequential_ids(
        writes, writes.count(), ["fetch_id", "position"], "seq", after_seq
    )
    keys_df = writes.select(*QUOTE_KEY)
    # Prefilter only if the keys can be broadcast, to avoid an extra shuffle. Unmatched rows are dropped below anyway.
    existing_df = (
        raw_df.join(broadcast(keys_df), list(QUOTE_KEY), "left_semi")
        if fits_broadcast(keys_df)
        else raw_df
    )
    versions_df = existing_df.withColumn("seq", lit(after_seq)).unionByName(
        sequenced_df.select(*QUOTE_COLUMNS, "seq")
    )
    value_columns = [name for name in QUOTE_COLUMNS if name not in QUOTE_KEY]
    lagged_df = (
        OrderedGroups.of(versions_df, RAW_RATES.sort_key, "seq")
        .with_previous(*value_columns)
        .rows
    )
    has_previous = col("previous").isNotNull()
    before = when(
        has_previous,
        wire_row(struct(*QUOTE_KEY, *[f"previous.{name}" for name in value_columns])),
    )
    op = when(has_previous, "u").otherwise("c")
    after = wire_row(struct(*QUOTE_COLUMNS))
    return capture.to_change_records(
        lagged_df.filter(col("seq") > after_seq), op, before, after, col("load_dttm")
    )


def read_stage_with_change_counts(
    warehouse: Warehouse, records: DataFrame
) -> DataFrame:
    """Read stage with per-key `inserts` and `updates` counts from the topic and the applied change's `before_value`."""
    payload_schema = "seq bigint, op string, before struct<value: double>, after struct<rate_date: int, char_code: string>"
    parsed_df = records.select(
        from_json("record_value", payload_schema).alias("body")
    ).select(
        date_from_unix_date("body.after.rate_date").alias("rate_date"),
        "body.after.char_code",
        "body.seq",
        "body.op",
        to_decimal_scale6(col("body.before.value")).alias("before_value"),
    )
    # Materialize to avoid reparsing the records on every action on the result.
    changes_df = materialize(parsed_df)
    counts = {
        name: count_if(col("op") == op)
        for name, op in (("inserts", "c"), ("updates", "u"))
    }
    join_keys = list(STAGE_RATES.sort_key)
    stage_df = warehouse.table(STAGE_RATES).read(bookkeeping=True)
    # Flag applied changes using only stage's keys and `seq`, so that full stage rows are shuffled only once.
    applied_df = (
        stage_df.select(*join_keys, "seq").distinct().withColumn("applied", lit(True))
    )
    before_value = F.max(when(col("applied"), col("before_value"))).alias(
        "before_value"
    )
    flagged_df = changes_df.join(applied_df, [*join_keys, "seq"], "left")
    change_stats_df = flagged_df.groupBy(*join_keys).agg(
        *[count.alias(name) for name, count in counts.items()], before_value
    )
    return (
        stage_df.join(change_stats_df, join_keys, "left")
        .select(*QUOTE_COLUMNS, *counts, "before_value")
        .fillna(0, list(counts))
    )


def live_capture_run(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Run the CDC pipeline on the archived documents and return stage with per-key change counts."""
    warehouse = Warehouse.trial(spark, data_dir, RATE_DOCUMENTS, RAW_RATES, STAGE_RATES)
    topic_folder = f"{warehouse.root}/topic"
    run_capture(warehouse, f"{warehouse.root}/changes", topic_folder, clock)
    return read_stage_with_change_counts(
        warehouse, spark.read.schema(ddl(TOPIC_RECORDS.columns)).parquet(topic_folder)
    )


def _load_batch(
    warehouse: Warehouse,
    fetches: DataFrame,
    log_folder: str,
    idempotency_key: IdempotencyKey,
) -> None:
    """Load a batch, logging first since before images need the unmodified raw table. Later writes are idempotent."""
    spark = warehouse.spark
    batch_name = f"batch-{idempotency_key.work}"
    load_time = timestamp_micros(
        lit(fetches.select(unix_micros("load_dttm")).first()[0])
    )
    with cached(
        ingest.classify_documents(ingest.read_archived_documents(warehouse, fetches))
    ) as classified_df:
        if not HadoopFileSystem(spark).exists(posixpath.join(log_folder, batch_name)):
            raw_df = warehouse.table(RAW_RATES).read(around=fetches)
            writes = ingest.build_quote_writes(classified_df, load_time)
            capture.append_to_change_log(
                log_folder,
                batch_name,
                build_changes_from_writes(
                    raw_df, writes, capture.last_seq(spark, log_folder)
                ),
            )
        ingest.upsert_classified_documents(warehouse, classified_df, load_time)
    warehouse.table(ingest.INGESTED_DOCUMENTS).append(
        fetches.select("fetch_id"), idempotency_key
    )
