"""Fetch daily rate documents from the publisher."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

# Takes a DataFrame of requests (rate_date, date_req) and a per-request timeout in seconds. Returns one row per request:
# (rate_date, http_status, content). Status and content are null if no response was received.
# An implementation that mirrors another archive may also return that archive's fetch_id.
Publisher = Callable[[DataFrame, float], DataFrame]


def http_publisher(
    url: str, connections: int = 8, open_url: Callable = urlopen
) -> Publisher:
    """Return a publisher that sends `GET <url>?date_req=...` from the executors, at most `connections` at a time."""

    def fetch_document(
        date_req: str, timeout: float
    ) -> tuple[int | None, bytes | None]:
        request_url = (
            f"{url}{'&' if '?' in url else '?'}{urlencode({'date_req': date_req})}"
        )
        try:
            with open_url(request_url, timeout=timeout) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    def publisher(requests: DataFrame, timeout: float) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rate_date, date_req in zip(batch["rate_date"], batch["date_req"]):
                    row = (rate_date, *fetch_document(date_req, timeout))
                    yield pd.DataFrame(
                        [row], columns=["rate_date", "http_status", "content"]
                    )

        partitioned_requests = requests.repartition(connections, "rate_date")
        return partitioned_requests.mapInPandas(
            fetch_partition, "rate_date date, http_status int, content binary"
        )

    return publisher
