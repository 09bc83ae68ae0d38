"""Test physical plan properties that matter at scale: shuffles, broadcasts, pruning and Python execution."""

from __future__ import annotations

import re

import pytest

from ratehouse.history import revisions
from ratehouse.plans import alerts, capture, ingest, mart
from ratehouse.plans.star_schema import StarSchema
from ratehouse.quality import feed
from ratehouse.reports import boards
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse
from tests.awkward_tables import document, element, xml
from tests.support import make_df, physical_plan, quote, work_done, write_table


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_mart_pushes_down_currency_filter_and_broadcasts_only_date_dimension(
    large, sample_dir
):
    plan = physical_plan(
        mart.build_mart_rows(StarSchema.in_folder(large, sample_dir)).filter(
            "char_code = 'USD'"
        )
    )
    assert "EqualTo(char_code,USD)" in plan
    assert plan.count("BroadcastExchange") == 1
    assert not re.search(r"hashpartitioning\(currency_key#\d+L, char_code", plan)


def test_alert_job_does_not_shuffle_fact_table(large, sample_dir):
    star = StarSchema.in_folder(large, sample_dir)
    breaches = alerts.find_latest_breaches(star, alerts.TWO_PERCENT_RULE)
    assert "In(currency_key" in physical_plan(breaches)
    with work_done(large) as metrics:
        breaches.collect()
    assert metrics["shuffled"] < star.fact.count() / 4


def test_top_movers_applies_partial_window_limit_before_shuffle(large, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(boards.top_daily_movers(large, sample_dir)),
    )


def test_change_log_scan_uses_predicate_pushdown_and_column_pruning(large, sample_dir):
    plan = physical_plan(revisions.rates_known_at_alert_time(large, sample_dir))
    assert "EqualTo(source_table,daily_rates_raw)" in plan
    assert "after_row:struct<value:double>" in plan and "before_row" not in plan


def test_quote_upsert_and_diff_use_file_sort_order(large, tmp_path, monkeypatch):
    write_table(tmp_path, RAW_RATES, [quote("USD", 0, 80)])
    warehouse = Warehouse.trial(large, str(tmp_path), RAW_RATES)
    original_write = Table._write
    plans = []
    before = warehouse.read(RAW_RATES)
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: plans.append(physical_plan(df)) or original_write(table, df),
    )
    ingest.load_documents(
        warehouse, make_df(large, RATE_DOCUMENTS, [document(1, 0, xml(element()))])
    )
    (upsert_plan,) = plans
    for plan in (
        upsert_plan,
        physical_plan(capture.diff_events(before, warehouse.read(RAW_RATES))),
    ):
        assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"char_code"}
        assert plan.count("Exchange hashpartitioning(char_code") == 2
