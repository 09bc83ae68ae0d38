"""Streaming ingestion: upsert quotes as their documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.plans.ingest import upsert_documents
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES
from ratehouse.sources.datasets import stream_table
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.batches import for_each_batch


def ingest_arrivals(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> None:
    """Ingest a document stream, timestamping rows with their fetch time. Older fetches never overwrite newer ones."""

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        upsert_documents(warehouse, batch, col("fetched_at"), newer_by=["fetch_id"])

    for_each_batch(documents, warehouse, "ingest_arrivals", process_batch, every)


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived documents into an empty raw table and return it with each row's fetch ID."""
    warehouse = Warehouse.trial(spark, data_dir)
    ingest_arrivals(warehouse, stream_table(spark, data_dir, RATE_DOCUMENTS))
    return warehouse.table(RAW_RATES).read(bookkeeping=True)
