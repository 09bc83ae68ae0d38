from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame

from ratehouse.plans.catch_up import fetch_missing_days, missing_days
from ratehouse.plans.refetch import refetch
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES
from ratehouse.sources.publisher import Publisher, http_publisher
from tests.awkward_tables import document, element, xml
from tests.support import (
    day,
    make_df,
    make_timestamp,
    quote,
    stopped_at,
    collect_values,
)


def scripted_publisher(responses: dict[str, list], log_path: Path) -> Publisher:
    """Build a stub publisher that replays each date's responses in order and logs requests to `log_path`.

    Each response is a body as bytes, an HTTP error status, or None to simulate a timeout.
    """

    def open_url(url: str, timeout: float):
        (date_req,) = parse_qs(urlsplit(url).query)["date_req"]
        with log_path.open("a") as log_file:
            log_file.write(f"{date_req} {timeout}\n")
        response = responses[date_req][log_path.read_text().count(date_req) - 1]
        if response is None:
            raise TimeoutError
        if isinstance(response, int):
            raise HTTPError(url, response, "refused", None, None)
        return nullcontext(SimpleNamespace(status=200, read=lambda: response))

    return http_publisher(
        "https://publisher.invalid/daily", connections=2, open_url=open_url
    )


def test_backfill_retries_once_and_skips_already_fetched_days(
    spark, warehouse, tmp_path
):
    warehouse.table(RAW_RATES).replace(make_df(spark, RAW_RATES, [quote("USD", 1, 80)]))
    # The publisher is a stub with synthetic responses.
    responses = {
        "20/11/2025": [b"\xff first"],
        "22/11/2025": [None, b"second"],
        "23/11/2025": [500, 503, b"at last"],
        "24/11/2025": [404, None, None, None],
    }
    log_path = tmp_path / "requests.log"
    publisher = scripted_publisher(responses, log_path)
    columns = ("date_req", "attempts", "fetched", "http_status", "content_bytes")

    report_df = fetch_missing_days(warehouse, publisher, day(4), day(0), retry_delay=0)
    assert collect_values(report_df, *columns) == [
        ("20/11/2025", 1, True, 200, 7),
        ("22/11/2025", 2, True, 200, 6),
        ("23/11/2025", 2, False, 503, None),
        ("24/11/2025", 2, False, None, None),
    ]
    assert [line.split()[1] for line in log_path.read_text().splitlines()] == ["30"] * 7

    rerun_report_df = fetch_missing_days(
        warehouse, publisher, day(4), day(0), retry_delay=0
    )
    assert collect_values(rerun_report_df, *columns) == [
        ("23/11/2025", 1, True, 200, 7),
        ("24/11/2025", 2, False, None, None),
    ]
    archive_df = warehouse.read(RATE_DOCUMENTS)
    fetched_rows = collect_values(
        archive_df.filter("http_status = 200"), "rate_date", "content"
    )
    assert fetched_rows == [
        (day(0), b"\xff first"),
        (day(2), b"second"),
        (day(3), b"at last"),
    ]
    assert len(set(collect_values(archive_df, "fetch_id"))) == 10


def test_missing_days_is_empty_when_end_precedes_start(spark):
    assert missing_days(make_df(spark, RAW_RATES, []), day(5), day(0)).count() == 0


def test_refetch_reloads_rejected_and_requested_days_and_resumes_without_duplicate_requests(
    spark, warehouse, tmp_path
):
    # The publisher is a stub, and its truncated responses are synthetic.
    full_xml = xml(element("USD", Value="81"), element("EUR", Value="91"))
    archived_docs = [
        document(1, 0, full_xml[:-9]),
        document(2, 1, full_xml),
        document(3, 2, None, 503),
        document(4, 3, full_xml),
    ]
    responses = {
        "20/11/2025": [full_xml[:-20], full_xml],
        "21/11/2025": [full_xml],
        "22/11/2025": [500, None],
    }
    warehouse.table(RATE_DOCUMENTS).replace(
        make_df(spark, RATE_DOCUMENTS, archived_docs)
    )
    warehouse.table(RAW_RATES).replace(
        make_df(spark, RAW_RATES, [quote("USD", 1, 80), quote("CNY", 1, 11)])
    )
    log_path = tmp_path / "requests.log"

    def run_refetch() -> DataFrame:
        return refetch(
            warehouse,
            scripted_publisher(responses, log_path),
            [day(0), day(1)],
            make_timestamp(9),
            retry_delay=0,
        )

    for step in ("attempt_1", "archive", "report", "load"):
        with stopped_at(f"000000/{step}"):
            run_refetch()
    assert collect_values(
        run_refetch(),
        "rate_date",
        "reason",
        "attempts",
        "verdict",
        "inserted",
        "corrected",
        "raw_rows",
    ) == [
        (day(0), "rejected", 2, "ok", 2, 0, 2),
        (day(1), "named", 1, "ok", 1, 1, 3),
        (day(2), "rejected", 2, "http_error", 0, 0, 0),
    ]
    assert [line.split()[1] for line in log_path.read_text().splitlines()] == ["30"] * 5
    assert collect_values(warehouse.read(RAW_RATES), "value") == [
        (11,),
        (81,),
        (81,),
        (91,),
        (91,),
    ]
    assert collect_values(warehouse.read(RATE_DOCUMENTS), "fetch_id") == [
        (fetch_id,) for fetch_id in range(1, 9)
    ]
