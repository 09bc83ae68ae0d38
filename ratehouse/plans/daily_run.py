"""End-to-end daily pipeline, from document ingestion to alerts, run in dependency order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ratehouse.operators.execution import run_concurrently
from ratehouse.plans.alerts import (
    DEFAULT_RULE,
    AlertRule,
    alert_latest_day,
    fires_on_latest_day,
)
from ratehouse.plans.capture import RATE_EVENTS, diff_events, event_quote_struct
from ratehouse.plans.ingest import load_documents, load_pending
from ratehouse.plans.landing import landing_rows, unfit_rows
from ratehouse.plans.mart import rebuild_mart
from ratehouse.plans.setup import ensure_tables
from ratehouse.plans.star_schema import load_star_schema
from ratehouse.plans.steps import run_at, run_steps
from ratehouse.schemas import (
    ALERT_LOG,
    DIM_CURRENCY,
    DIM_DATE,
    MART,
    QUOTE_COLUMNS,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_RATES,
    TableSpec,
)
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.replicate import upsert_from_source

STAGE_REJECTS = TableSpec(
    "quarantine", "stage_rejects", {**QUOTE_COLUMNS, "reasons": "string"}
)


def sync_stage(warehouse: Warehouse) -> None:
    """Store the diff between the staging and raw tables as change events and apply them to staging, except deletes."""
    events = warehouse.store(
        RATE_EVENTS, diff_events(warehouse.read(STAGE_RATES), warehouse.read(RAW_RATES))
    )
    quotes = (
        events.filter(col("op") != "d")
        .select(event_quote_struct("new").alias("quote"))
        .select("quote.*")
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert_from_source(warehouse, landing_rows(quotes)),
        lambda: warehouse.table(STAGE_REJECTS).replace(unfit_rows(quotes)),
    )


def run_day(
    warehouse: Warehouse,
    documents: DataFrame | None,
    clock: datetime,
    rule: AlertRule = DEFAULT_RULE,
) -> list[str]:
    """Ingest, replicate, load the star schema, rebuild the mart and raise alerts. Return the executed step names.

    If `documents` is None, pending documents are ingested from the archive. `clock` identifies the run. A failed step
    raises and aborts the run; calling again with the same clock resumes from that step.
    """
    run_key = run_at("daily_run", clock)
    steps = {
        "ingest": lambda: _ingest(warehouse, documents, clock),
        "replicate": lambda: sync_stage(warehouse),
        "star_schema": lambda: load_star_schema(warehouse),
        "mart": lambda: rebuild_mart(warehouse),
        "alerts": lambda: alert_latest_day(
            warehouse, warehouse.read(MART), rule, clock, run_key
        ),
    }
    ensure_tables(warehouse)
    return run_steps(warehouse, run_key, steps)


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    clock: datetime = FIXED_CLOCK,
) -> DataFrame:
    """Run the daily pipeline on the archived documents and return the mart with an `alerted` flag."""
    warehouse = Warehouse.trial(
        spark, data_dir, RAW_RATES, STAGE_RATES, DIM_DATE, DIM_CURRENCY, ALERT_LOG
    )
    run_day(warehouse, read_table(spark, data_dir, RATE_DOCUMENTS), clock, rule)
    mart = warehouse.read(MART)
    return mart.withColumn(
        "alerted", coalesce(fires_on_latest_day(mart, rule), lit(False))
    )


def _ingest(warehouse: Warehouse, documents: DataFrame | None, clock: datetime) -> None:
    if documents is None:
        load_pending(warehouse, clock)
    else:
        load_documents(warehouse, documents, clock)
