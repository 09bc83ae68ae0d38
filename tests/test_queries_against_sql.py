"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratehouse.history import currencies, revisions
from ratehouse.plans import alerts, capture, dimensions, facts, mart, setup, star_schema
from ratehouse.quality import alert_log, feed, integrity, replication, traffic
from ratehouse.reports import boards, conversion, market, periods, risk
from ratehouse.sql_text import load_sql
from ratehouse.streaming import live_prices, monitoring, warehouse_feeds
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

QUERIES = [
    currencies.currency_attribute_versions,
    currencies.currency_history,
    revisions.restore_raw_rates,
    revisions.compact_changes,
    revisions.rate_revision_history,
    revisions.rates_known_at_alert_time,
    alerts.raise_alerts,
    alerts.raise_alerts_two_percent,
    alerts.backfill_alerts,
    capture.capture_changes,
    dimensions.build_dim_date,
    dimensions.build_dim_currency,
    facts.build_fact,
    facts.build_precise_fact,
    mart.build_mart,
    mart.refresh_mart_increment,
    setup.init_warehouse,
    star_schema.build_star_schema,
    alert_log.nominal_change_effects,
    alert_log.dedupe_alert_log,
    alert_log.audit_alerts,
    alert_log.alert_threshold_sweep,
    feed.load_timeliness,
    feed.quote_gaps,
    feed.frozen_quotes,
    feed.outlier_moves,
    integrity.check_columns,
    integrity.check_unique_keys,
    integrity.check_fact_references,
    replication.check_change_chain,
    replication.reconcile_replica,
    traffic.approx_hot_currencies,
    boards.latest_rate_board,
    boards.unit_rate_moves,
    boards.top_daily_movers,
    conversion.filled_daily_rates,
    conversion.cross_rates,
    market.rouble_index,
    market.watchlist_correlation,
    periods.monthly_rate_bars,
    periods.calendar_rollup,
    periods.period_returns,
    risk.rolling_rate_stats,
    risk.ewma_volatility,
    risk.value_at_risk_backtest,
    live_prices.stream_latest_quotes,
    live_prices.stream_cross_rates,
    monitoring.stream_correction_alerts,
    monitoring.stream_hourly_changes,
    monitoring.stream_revision_bursts,
    warehouse_feeds.replay_parked_rates,
    warehouse_feeds.stream_mirror_with_deletes,
    warehouse_feeds.stream_mart,
    warehouse_feeds.stream_fact_upserts,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future of each query's rows. Queries run concurrently because planning dominates on small tables."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda q: collect_rows(q(spark, data_dir)), query)
            for query in QUERIES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, results, data_dir):
    assert_same_rows(
        results[query].result(), run_duckdb_query(data_dir, load_sql(query.__name__))
    )
