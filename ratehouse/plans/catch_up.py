"""Catch-up job: fetch documents for all dates that were never loaded and archive the responses for ingestion."""

from __future__ import annotations

import time
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    length,
    lit,
    max_by,
    when,
)

from ratehouse.functions.dates import format_request_date, run_timestamp
from ratehouse.operators.execution import cached
from ratehouse.operators.numbering import get_max_id
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES
from ratehouse.settings import FIRST_DAY
from ratehouse.sources.documents import is_successful_response
from ratehouse.sources.publisher import Publisher
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse

# Request timeout and retry policy.
TIMEOUT_SECONDS = 30
RETRIES = 1
RETRY_DELAY_SECONDS = 120


def missing_days(
    loaded_rates: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates from `start_date` to `end_date`, inclusive, with no matching `rate_date` in `loaded_rates`."""
    offsets = loaded_rates.sparkSession.range(max((end_date - start_date).days + 1, 0))
    calendar = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("rate_date")
    )
    return calendar.join(
        loaded_rates.select("rate_date").distinct(), "rate_date", "left_anti"
    )


def fetch_missing_days(
    warehouse: Warehouse,
    publisher: Publisher,
    end_date: date,
    start_date: date = FIRST_DAY,
    clock: datetime | None = None,
    timeout: float = TIMEOUT_SECONDS,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Fetch every date that is neither loaded nor successfully archived, retry failures, and return a per-date report.

    All responses are archived unchanged, including failures. A failure for one date doesn't affect the others.
    """
    archive = warehouse.table(RATE_DOCUMENTS)
    max_existing_id = get_max_id(archive.read(), "fetch_id")
    num_days = (end_date - start_date).days + 1

    with cached(
        missing_days(warehouse.read(RAW_RATES), start_date, end_date)
    ) as missing_dates:
        for attempt in range(RETRIES + 1):
            archived_dates = (
                archive.read()
                .filter(is_successful_response(col("http_status")))
                .select("rate_date")
                .distinct()
            )
            pending_dates = missing_dates.join(archived_dates, "rate_date", "left_anti")
            if pending_dates.count() == 0:
                break
            if attempt:
                time.sleep(retry_delay)
            # Materialize the responses first so that recomputing a downstream task doesn't resend the requests.
            responses = materialize(
                publisher(
                    pending_dates.withColumn(
                        "date_req", format_request_date(col("rate_date"))
                    ),
                    timeout,
                )
            )
            first_id = lit(max_existing_id + 1 + attempt * num_days).cast("bigint")
            fetch_id = first_id + datediff("rate_date", lit(start_date))
            archive.append(
                responses.withColumns(
                    {"fetch_id": fetch_id, "fetched_at": run_timestamp(clock)}
                )
            )

    return _build_fetch_report(archive.read().filter(col("fetch_id") > max_existing_id))


def _build_fetch_report(responses: DataFrame) -> DataFrame:
    is_success = is_successful_response(col("http_status"))
    return responses.groupBy(
        "rate_date", format_request_date(col("rate_date")).alias("date_req")
    ).agg(
        count("*").cast("int").alias("attempts"),
        bool_or(is_success).alias("fetched"),
        max_by("http_status", "fetch_id").alias("http_status"),
        F.max(when(is_success, length("content")))
        .cast("bigint")
        .alias("content_bytes"),
    )
