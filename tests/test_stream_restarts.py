"""Verify that streaming jobs produce the same rows with shuffled, split and replayed input and mid-batch failures."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratehouse.plans.dimensions import update_dim_currency
from ratehouse.plans.ingest import REJECTED_DOCUMENTS
from ratehouse.plans.mart import RATE_MOVES
from ratehouse.plans.setup import ensure_tables
from ratehouse.schemas import (
    FACT_RATES,
    RATE_CHANGES,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
    TableSpec,
)
from ratehouse.sources.datasets import stream_files
from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.warehouse import Warehouse
from ratehouse.sql_text import load_sql
from ratehouse.streaming import (
    documents,
    live_prices,
    monitoring,
    replicate,
    warehouse_feeds,
)
from ratehouse.streaming.batches import for_each_batch
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_change,
    day,
    make_df,
    read_input_rows,
    make_timestamp,
    quote,
    run_duckdb_query,
    collect_values,
    work_done,
    write_table,
)

CHANGE_STREAMS = {
    "stream_mirror_with_deletes": (
        warehouse_feeds.mirror_changes,
        warehouse_feeds.read_mirror,
    ),
    "stream_fact_upserts": (warehouse_feeds.feed_fact, lambda w: w.read(FACT_RATES)),
    "stream_mart": (warehouse_feeds.feed_moves, lambda w: w.read(RATE_MOVES)),
    "stream_latest_quotes": (
        live_prices.feed_board,
        lambda w: w.read(live_prices.QUOTE_BOARD),
    ),
    "stream_cross_rates": (
        live_prices.feed_dollar_prices,
        live_prices.read_dollar_prices,
    ),
    "stream_correction_alerts": (
        monitoring.alert_corrections,
        lambda w: w.read(monitoring.CORRECTION_ALERTS),
    ),
    "stream_hourly_changes": (
        monitoring.count_changes,
        lambda w: w.read(monitoring.HOURLY_CHANGES),
    ),
    "stream_revision_bursts": (monitoring.track_bursts, monitoring.read_bursts),
}


@pytest.fixture
def deliver_badly(warehouse: Warehouse, tmp_path: Path, monkeypatch) -> Callable:
    """Run a job on three shuffled, overlapping input batches, injecting a failure right after a write in the second."""
    create_text = HadoopFileSystem.create_text

    def write_then_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        create_text(fs, path, text)
        raise RuntimeError("stopped by the test")

    def run_with_faults(job: Callable, spec: TableSpec, rows: list[dict]) -> None:
        def run_batch(name: str, batch_rows: list[dict]) -> None:
            write_table(tmp_path / "inbox", spec, batch_rows, name)
            job(
                warehouse,
                stream_files(
                    warehouse.spark, str(tmp_path / "inbox"), spec, files_per_batch=1
                ),
            )

        rows = random.Random(3).sample(rows, len(rows))
        run_batch("first", rows[0::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(HadoopFileSystem, "create_text", write_then_fail)
            run_batch("second", rows[1::3])
        run_batch("third", rows[2::3] + rows[0::6])

    return run_with_faults


@pytest.mark.parametrize("name", CHANGE_STREAMS)
def test_change_stream(name, warehouse, awkward_dir, deliver_badly):
    job, read_output = CHANGE_STREAMS[name]
    ensure_tables(warehouse, data_dir=awkward_dir)
    deliver_badly(job, RATE_CHANGES, read_input_rows(awkward_dir, RATE_CHANGES))
    expected = run_duckdb_query(awkward_dir, load_sql(name))
    assert expected
    assert_same_rows(read_output(warehouse), expected)


def test_topic_stream(warehouse, awkward_dir, deliver_badly):
    records = read_input_rows(awkward_dir, TOPIC_RECORDS)
    deliver_badly(replicate.replicate_topic, TOPIC_RECORDS, records)
    assert_same_rows(
        warehouse.read(STAGE_RATES), by_hand.expected_stage_rows([], records)
    )
    classified = [
        record | {"outcome": by_hand.decoded(record)["outcome"]} for record in records
    ]
    rejected = [
        record
        for record in classified
        if record["outcome"] in replicate.REJECTION_REASONS
    ]
    assert_same_rows(warehouse.read(replicate.REJECTED_RECORDS), rejected)


def test_document_stream(warehouse, awkward_dir, deliver_badly):
    document_rows = read_input_rows(awkward_dir, RATE_DOCUMENTS)
    deliver_badly(documents.ingest_arrivals, RATE_DOCUMENTS, document_rows)
    assert_same_rows(
        warehouse.table(RAW_RATES).read(bookkeeping=True),
        by_hand.expected_raw_rows(document_rows),
    )
    rejected = collect_values(warehouse.read(REJECTED_DOCUMENTS), "fetch_id")
    assert rejected and len(rejected) == len(set(rejected))


def test_late_update_merges_bursts_across_month_partitions(spark, warehouse, tmp_path):
    def run_batch(name: str, minutes: list[int]) -> list[tuple]:
        # Day 11 is the first of December.
        rows = [
            make_change(
                100 + m, "u", "USD", 0, 1.0, committed_at=make_timestamp(11, minutes=m)
            )
            for m in minutes
        ]
        write_table(tmp_path / "inbox", RATE_CHANGES, rows, name)
        monitoring.track_bursts(
            warehouse, stream_files(spark, str(tmp_path / "inbox"), RATE_CHANGES)
        )
        return collect_values(monitoring.read_bursts(warehouse), "first_at", "updates")

    assert run_batch("apart", [-10, 50]) == [
        (make_timestamp(11, minutes=-10), 1),
        (make_timestamp(11, minutes=50), 1),
    ]
    assert run_batch("bridge", [20]) == [(make_timestamp(11, minutes=-10), 3)]


@contextmanager
def only_periods_readable(warehouse: Warehouse, *periods: int) -> Iterator[None]:
    """Temporarily zero out the data files outside the given period partitions, so that reading them fails."""
    partition_dirs = {f"period={period}" for period in periods}
    files = Path(warehouse.root).glob("**/period=*/*.parquet")
    original_contents = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in partition_dirs
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_late_rate_reads_only_adjacent_partitions_for_its_currency(
    spark, warehouse, tmp_path
):
    def run_batch(name: str, rows: list[dict]) -> None:
        write_table(tmp_path / "inbox", RATE_CHANGES, rows, name)
        warehouse_feeds.feed_moves(
            warehouse, stream_files(spark, str(tmp_path / "inbox"), RATE_CHANGES)
        )

    # EUR is quoted in every month from November to June. USD has no quotes from January to April.
    eur_changes = [
        make_change(month, "c", "EUR", 30 * month, 90.0) for month in range(8)
    ]
    run_batch(
        "history",
        [
            *eur_changes,
            *[
                make_change(10 + month, "c", "USD", 30 * month, 80.0 + month)
                for month in (0, 1, 6, 7)
            ],
        ],
    )
    with only_periods_readable(warehouse, 202512, 202602, 202605):
        run_batch("late", [make_change(20, "c", "USD", 90, 70.0)])
    usd_moves = collect_values(
        warehouse.read(RATE_MOVES).filter("char_code = 'USD'"), "full_date", "rate_prev"
    )
    assert usd_moves == [
        (day(0), None),
        (day(30), 80),
        (day(90), 81),
        (day(180), 70),
        (day(210), 86),
    ]


def test_late_update_reads_only_its_own_burst_partition(spark, warehouse, tmp_path):
    def run_batch(name: str, rows: list[dict]) -> None:
        write_table(tmp_path / "inbox", RATE_CHANGES, rows, name)
        monitoring.track_bursts(
            warehouse, stream_files(spark, str(tmp_path / "inbox"), RATE_CHANGES)
        )

    run_batch(
        "history",
        [
            make_change(
                month, "u", "USD", 0, 1.0, committed_at=make_timestamp(30 * month)
            )
            for month in range(4)
        ],
    )
    with only_periods_readable(warehouse, 202512):
        run_batch(
            "late",
            [
                make_change(
                    9, "u", "USD", 0, 1.0, committed_at=make_timestamp(30, minutes=30)
                )
            ],
        )
    assert [
        count
        for _, count in collect_values(
            monitoring.read_bursts(warehouse), "first_at", "updates"
        )
    ] == [1, 2, 1, 1]


def test_pending_rates_are_not_reprocessed_when_dimension_is_unchanged(
    spark, warehouse, tmp_path
):
    def run_batch(name: str, rows: list[dict]) -> None:
        write_table(tmp_path / "inbox", RATE_CHANGES, rows, name)
        warehouse_feeds.feed_fact(
            warehouse, stream_files(spark, str(tmp_path / "inbox"), RATE_CHANGES)
        )

    update_dim_currency(warehouse, make_df(spark, STAGE_RATES, [quote("USD", 0, 1)]))
    run_batch("unknown", [make_change(i, "c", f"{i:03d}", 0, 1.0) for i in range(500)])
    run_batch("first", [make_change(1000, "c", "USD", 0, 80.0)])
    with work_done(spark) as metrics:
        run_batch("second", [make_change(1001, "c", "USD", 1, 81.0)])
    assert metrics["read"] + metrics["written"] < 50


def test_backlog_is_fully_processed_in_bounded_batches(spark, warehouse, tmp_path):
    for i in range(3):
        write_table(
            tmp_path / "inbox",
            RATE_CHANGES,
            [make_change(i, "c", "USD", i, 80.0)],
            str(i),
        )
    batch_sizes = []
    max_bytes = (tmp_path / "inbox" / "0.parquet").stat().st_size * 5 // 2
    changes_df = stream_files(
        spark, str(tmp_path / "inbox"), RATE_CHANGES, batch_bytes=max_bytes
    )
    for_each_batch(
        changes_df,
        warehouse,
        "count",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == [2, 1]


def test_change_is_deferred_until_currency_key_exists(spark, warehouse, tmp_path):
    def run_batch(
        name: str, known_codes: list[str], rows: list[dict]
    ) -> tuple[list, list]:
        update_dim_currency(
            warehouse,
            make_df(spark, STAGE_RATES, [quote(code, 0, 1) for code in known_codes]),
        )
        write_table(tmp_path / "inbox", RATE_CHANGES, rows, name)
        warehouse_feeds.feed_fact(
            warehouse, stream_files(spark, str(tmp_path / "inbox"), RATE_CHANGES)
        )
        pending_df = warehouse.read(warehouse_feeds.PARKED_RATES)
        return collect_values(
            warehouse.read(FACT_RATES), "currency_key", "rate_value"
        ), collect_values(pending_df, "char_code")

    first_batch = [
        make_change(1, "c", "USD", 0, 80.0),
        make_change(2, "c", "EUR", 0, 90.0),
        make_change(3, "u", "EUR", 0, 91.0),
    ]
    assert run_batch("first", ["USD"], first_batch) == ([(1, 80)], [("EUR",)])
    assert run_batch("second", ["EUR"], [make_change(4, "u", "USD", 0, 81.0)]) == (
        [(1, 81), (2, 91)],
        [],
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_table(input_dir, RATE_CHANGES, [make_change(1, "c", "USD", 0, 80.0)], "first")
    write_table(tmp_path, RATE_CHANGES, [make_change(2, "c", "USD", 1, 81.0)], "second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live_prices.feed_board,
            warehouse,
            stream_files(spark, str(input_dir), RATE_CHANGES),
            "1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (input_dir / "second.parquet").hardlink_to(tmp_path / "second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert collect_values(
        warehouse.read(live_prices.QUOTE_BOARD), "value", "prev_value"
    ) == [(81.0, 80.0)]
