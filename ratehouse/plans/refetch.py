"""Refetch dates whose latest response was rejected, plus explicitly requested dates to pick up corrections.

Unlike catch-up, this validates every response, so truncated or malformed documents count as failures and are retried.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, explode, lit, when

from ratehouse.functions.dates import format_request_date, run_timestamp
from ratehouse.operators.keyed import get_latest_per_key, join_snapshots
from ratehouse.operators.numbering import get_max_id, assign_sequential_ids
from ratehouse.plans import ingest
from ratehouse.plans.catch_up import RETRIES, RETRY_DELAY_SECONDS, TIMEOUT_SECONDS
from ratehouse.plans.steps import run_at, run_steps
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RATE_DOCUMENTS,
    RAW_RATES,
    TableSpec,
)
from ratehouse.sources.publisher import Publisher
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse

_ATTEMPT_COLUMNS = {
    "rate_date": "date",
    "reason": "string",
    "attempts": "int",
    "verdict": "string",
}

# State of the current run: one row with zero attempts per planned date, plus one row per request with its response.
REFETCH_REQUESTS = TableSpec(
    "raw", "refetch_requests", {**_ATTEMPT_COLUMNS, **RATE_DOCUMENTS.columns}
)

# Outcome per run and date. If a date failed again, its verdict holds the failure reason.
REFETCHED_DAYS = TableSpec(
    "raw",
    "refetched_days",
    {"run_at": "timestamp", **_ATTEMPT_COLUMNS}
    | dict.fromkeys(("fetch_id", "inserted", "corrected", "raw_rows"), "bigint"),
    key=("run_at", "rate_date"),
)


def find_rejected_days(warehouse: Warehouse) -> DataFrame:
    """Return the dates whose latest archived response fails validation. Older responses are not parsed."""
    latest_fetches = (
        warehouse.read(RATE_DOCUMENTS)
        .groupBy("rate_date")
        .agg(F.max("fetch_id").alias("fetch_id"))
    )
    classified_df = ingest.classify_documents(
        ingest.read_archived_documents(warehouse, materialize(latest_fetches))
    )
    return classified_df.filter(col("verdict").isin(*ingest.REJECTION_REASONS)).select(
        "rate_date"
    )


def refetch(
    warehouse: Warehouse,
    publisher: Publisher,
    explicit_dates: Sequence[date],
    clock: datetime,
    timeout: float = TIMEOUT_SECONDS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Refetch rejected dates and `explicit_dates`, retry failures once, and load valid responses into the raw table.

    Returns one row per requested date with the refetch reason, the last attempt's verdict, and the `inserted` and
    `corrected` quote counts. All responses are archived unchanged. `clock` identifies the run: calling again with
    the same value resumes an interrupted run without repeating requests whose results were already persisted.
    """
    run_key = run_at("refetch", clock)
    requests_table = warehouse.table(REFETCH_REQUESTS)

    def fetch_pending_dates(attempt: int) -> None:
        latest_attempts = get_latest_per_key(
            requests_table.read().select(*_ATTEMPT_COLUMNS), ["rate_date"], ["attempts"]
        )
        needs_fetch = col("verdict").isNull() | col("verdict").isin(
            *ingest.REJECTION_REASONS
        )
        pending_dates = latest_attempts.filter(
            needs_fetch & (col("attempts") < attempt)
        ).select("rate_date", "reason")
        if not pending_dates.isEmpty():
            time.sleep(retry_delay if attempt > 1 else 0)
            responses = _fetch_days(
                warehouse, publisher, pending_dates.select("rate_date"), timeout
            )
            outcomes = (
                ingest.classify_documents(responses)
                .select("rate_date", "verdict")
                .join(pending_dates, "rate_date")
            )
            audit_columns = {
                "fetched_at": run_timestamp(clock),
                "attempts": lit(attempt),
            }
            requests_table.append(
                responses.join(outcomes, "rate_date").withColumns(audit_columns)
            )

    def read_responses() -> DataFrame:
        return (
            requests_table.read()
            .filter("fetch_id IS NOT NULL")
            .select(*RATE_DOCUMENTS.columns)
        )

    steps = {
        "plan": lambda: requests_table.replace(
            _plan_requests(warehouse, explicit_dates)
        ),
        **{
            f"attempt_{attempt}": partial(fetch_pending_dates, attempt)
            for attempt in range(1, RETRIES + 2)
        },
        "archive": lambda: warehouse.table(RATE_DOCUMENTS).append(
            read_responses(), run_key
        ),
        # The report compares against the raw table's previous state, so it must run before the load.
        "report": lambda: _append_refetch_report(
            warehouse, read_responses(), clock, run_key
        ),
        "load": lambda: ingest.load_documents(warehouse, read_responses(), clock),
    }
    run_steps(warehouse, run_key, steps)
    return (
        warehouse.read(REFETCHED_DAYS)
        .filter(col("run_at") == run_timestamp(clock))
        .drop("run_at")
    )


def _plan_requests(warehouse: Warehouse, explicit_dates: Sequence[date]) -> DataFrame:
    explicit_dates_df = warehouse.spark.range(1).select(
        explode(lit(list(explicit_dates)).cast("array<date>")), lit(False)
    )
    dates_df = (
        find_rejected_days(warehouse)
        .withColumn("is_rejected", lit(True))
        .union(explicit_dates_df)
    )
    reason = when(bool_or("is_rejected"), "rejected").otherwise("named")
    requests_df = dates_df.groupBy("rate_date").agg(
        reason.alias("reason"), lit(0).alias("attempts")
    )
    return requests_df.withColumns(
        {
            name: lit(None)
            for name in REFETCH_REQUESTS.columns
            if name not in requests_df.columns
        }
    )


def _fetch_days(
    warehouse: Warehouse, publisher: Publisher, dates_df: DataFrame, timeout: float
) -> DataFrame:
    """Fetch the given dates. Received responses keep the publisher's `fetch_id` if provided, or get a new one."""
    # Materialize the responses first so that recomputing a downstream task does not resend requests.
    responses = materialize(
        publisher(
            dates_df.withColumn("date_req", format_request_date(col("rate_date"))),
            timeout,
        )
    )
    if "fetch_id" in responses.columns:
        return responses
    max_fetch_id = max(
        get_max_id(warehouse.read(spec), "fetch_id")
        for spec in (RATE_DOCUMENTS, REFETCH_REQUESTS)
    )
    responses_with_ids = assign_sequential_ids(
        responses, responses.count(), ["rate_date"], "fetch_id", max_fetch_id
    )
    return responses_with_ids.withColumn(
        "fetch_id", when(col("http_status").isNotNull(), col("fetch_id"))
    )


def _append_refetch_report(
    warehouse: Warehouse, responses: DataFrame, clock: datetime, run_key: IdempotencyKey
) -> None:
    latest_attempts = get_latest_per_key(
        warehouse.read(REFETCH_REQUESTS).select(*_ATTEMPT_COLUMNS, "fetch_id"),
        ["rate_date"],
        ["attempts"],
    )
    compare_columns = [name for name in QUOTE_COLUMNS if name != "load_dttm"]
    # Safe to broadcast: there is at most one row per calendar day.
    existing_df = (
        warehouse.table(RAW_RATES)
        .read(around=latest_attempts)
        .join(broadcast(latest_attempts), "rate_date", "left_semi")
    )
    incoming_df = ingest.get_latest_accepted_quotes(
        ingest.classify_documents(responses), run_timestamp(clock)
    ).select(*compare_columns)
    old, new = col("old"), col("new")
    counts = {
        "inserted": count_if(old.isNull()),
        "corrected": count_if(old != new),
        "raw_rows": F.count("*"),
    }
    grouped_by_date = join_snapshots(existing_df, incoming_df, QUOTE_KEY).groupBy(
        "rate_date"
    )
    report_df = latest_attempts.join(
        grouped_by_date.agg(*[count.alias(name) for name, count in counts.items()]),
        "rate_date",
        "left",
    )
    warehouse.table(REFETCHED_DAYS).append(
        report_df.fillna(0, list(counts)).withColumn("run_at", run_timestamp(clock)),
        run_key,
    )
