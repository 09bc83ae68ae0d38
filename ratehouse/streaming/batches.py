"""Helpers for checkpointed micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter

from ratehouse.operators.execution import cached
from ratehouse.operators.lookups import fits_broadcast
from ratehouse.schemas import TableSpec
from ratehouse.sources.tables import IdempotencyKey, Table
from ratehouse.sources.warehouse import Warehouse

# On restart, the last batch is replayed with the same idempotency key. Pass the key to any non-idempotent write.
BatchHandler = Callable[[DataFrame, IdempotencyKey], None]

# Each append adds files to the seen-changes table, so every Nth batch compacts its partitions instead.
_BATCHES_PER_MERGE = 64


def run_writer(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> None:
    """Start a streaming query from `checkpoint_path` and wait for it to terminate."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Call `handler` on each micro-batch, storing the job's checkpoint in the warehouse."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID also changes, so the key stays unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, IdempotencyKey(job_name, f"{query_id}/{batch_id}"))

    run_writer(
        stream.writeStream.foreachBatch(process_batch),
        warehouse.progress_path(job_name),
        every,
    )


def filter_unseen_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Return the distinct changes whose `seq` is not in the matching partitions of `table`.

    Small batches are broadcast to avoid shuffling the table.
    """
    seen_seqs = table.read(around=changes).select("seq")
    batch_seqs = changes.select("seq")
    if table.exists() and fits_broadcast(batch_seqs):
        seen_seqs = seen_seqs.join(broadcast(batch_seqs), "seq", "left_semi")
    return changes.distinct().join(seen_seqs, "seq", "left_anti")


def for_each_new_change(
    changes: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> None:
    """Like `for_each_batch`, but deduplicate by `seq` across batches, however late a duplicate arrives.

    Seen changes are tracked in a table partitioned by commit time, and each batch reads only the matching partitions.
    """
    columns = {"seq": "bigint", "committed_at": "timestamp"}
    seen_table = warehouse.table(
        TableSpec(
            "replication",
            f"{job_name}_seen",
            columns,
            key=("seq",),
            dated_by="committed_at",
        )
    )

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(filter_unseen_changes(seen_table, batch)) as new_changes:
            # Mark changes as seen last, so a batch replayed after a failure between the writes still counts as new.
            handler(new_changes, idempotency_key)
            if seen_table.version() % _BATCHES_PER_MERGE:
                seen_table.append(new_changes.select(*columns), idempotency_key)
            else:
                seen_table.rewrite(
                    new_changes, new_changes.select(*columns).union, idempotency_key
                )

    for_each_batch(changes, warehouse, job_name, process_batch, every)
