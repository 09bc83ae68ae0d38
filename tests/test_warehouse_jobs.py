from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from ratehouse.operators.constraints import ConstraintError
from ratehouse.plans import alerts, daily_run, dimensions, facts, mart, star_schema
from ratehouse.schemas import (
    ALERT_LOG,
    DIM_CURRENCY,
    DIM_DATE,
    FACT_EXCHANGE_RATE,
    FACT_RATES,
    LANDING,
    MART,
    MOVE_COLUMNS,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_EXPORT,
    STAGE_RATES,
)
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.warehouse import Warehouse
from ratehouse.sql_text import load_sql
from tests import by_hand
from tests.awkward_tables import document, element, xml
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    read_input_rows,
    make_timestamp,
    quote,
    collect_rows,
    run_duckdb_query,
    stopped_at,
    collect_values,
    write_table,
)

# Currency code, day offset, value; then the expected mart rate, previous rate, change and relative change.
EXAMPLE = [
    ("CNY", 1, "11.00005", "11.0001", None, None, None),
    ("CNY", 3, "10.7", "10.7", "11.0001", "-0.3001", "-0.027282"),
    ("EUR", 0, "90", "90", None, None, None),
    ("EUR", 1, "0", "0", "90", "-90", "-1"),
    ("EUR", 3, "91", "91", "0", "91", None),
    ("JPY", 1, "50", "50", None, None, None),
    ("JPY", 3, "200", "200", "50", "150", "3"),
    ("USD", 0, "80", "80", None, None, None),
    ("USD", 1, "81.6", "81.6", "80", "1.6", "0.02"),
    ("USD", 3, "244.8", "244.8", "81.6", "163.2", "2"),
]


def load(warehouse: Warehouse, *quotes: dict) -> None:
    warehouse.table(STAGE_RATES).replace(make_df(warehouse.spark, STAGE_RATES, quotes))
    star_schema.load_star_schema(warehouse)
    mart.rebuild_mart(warehouse)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    load(warehouse, *[quote(*row[:3]) for row in EXAMPLE])
    return warehouse


def test_mart_and_dim_date_match_worked_example(example):
    expected = [
        (code, day(offset), *[text and Decimal(text) for text in move])
        for code, offset, _, *move in EXAMPLE
    ]
    assert (
        collect_values(example.read(MART), "char_code", "full_date", *MOVE_COLUMNS)
        == expected
    )
    date_rows = collect_values(example.read(DIM_DATE), "*")
    assert date_rows[2:] == [
        (20251123, day(3), 2025, 4, 11, "November", 23, 7, "Sunday", True)
    ]


def test_default_rule_fires_when_rate_triples_and_again_on_rerun(example, warehouse):
    for _ in range(2):
        alerts.alert_latest_day(warehouse, example.read(MART))
    message = "Курс USD изменился на 2.000000% (163.2000 руб.) за день 2025-11-23"
    assert collect_values(warehouse.read(ALERT_LOG), "alert_id", "rule_details") == [
        (1, message),
        (2, message),
    ]


def test_two_percent_rule_and_backfill_do_not_duplicate_alerts(example, warehouse):
    initial_alerts_df = alerts.alert_latest_day(
        warehouse, example.read(MART), alerts.TWO_PERCENT_RULE
    )
    assert collect_values(initial_alerts_df, "rule_details") == [
        ("Курс CNY изменился на -2.7282% (-0.3001 руб.) за день 2025-11-23",),
        ("Курс USD изменился на 200.0000% (163.2000 руб.) за день 2025-11-23",),
    ]
    all_currencies_rule = replace(alerts.TWO_PERCENT_RULE, watchlist=None)
    new_alerts_df = alerts.alert_all_days(
        warehouse, example.read(STAGE_RATES), all_currencies_rule
    )
    assert collect_values(new_alerts_df, "alert_id", "char_code") == [
        (3, "EUR"),
        (4, "USD"),
        (5, "JPY"),
    ]
    files = warehouse.read(ALERT_LOG).inputFiles()
    assert (
        alerts.alert_all_days(
            warehouse, example.read(STAGE_RATES), all_currencies_rule
        ).count()
        == 0
    )
    assert warehouse.read(ALERT_LOG).inputFiles() == files


def test_alerts_can_be_backfilled_for_missed_day(example, warehouse):
    new_alerts_df = alerts.alert_day(
        warehouse, example.read(MART), day(1), alerts.TWO_PERCENT_RULE
    )
    assert collect_values(new_alerts_df, "full_date", "char_code") == [
        (day(1), "EUR"),
        (day(1), "USD"),
    ]


def test_dim_date_month_and_day_names_use_locale(spark, warehouse):
    dimensions.extend_dim_date(
        warehouse, make_df(spark, LANDING, [quote("USD", 3, 1)]), locale="ru"
    )
    assert collect_values(warehouse.read(DIM_DATE), "month_name", "day_name") == [
        ("ноябрь", "воскресенье")
    ]


def test_reload_preserves_surrogate_keys_overwrites_attributes_and_can_empty_facts(
    warehouse,
):
    load(warehouse, quote("JPY", 5, 50, nominal=100))
    load(
        warehouse,
        quote("AUD", 6, 1),
        quote("JPY", 0, 50, nominal=100),
        quote("JPY", 6, 5, nominal=10, num_code=None),
    )
    currency_rows = collect_values(
        warehouse.read(DIM_CURRENCY),
        "currency_key",
        "char_code",
        "num_code",
        "nominal",
        "valid_from",
    )
    assert currency_rows == [(1, "JPY", None, 10, day(5)), (2, "AUD", "001", 1, day(6))]
    assert collect_values(warehouse.read(MART), "char_code", "nominal") == [
        ("AUD", 1),
        ("JPY", 10),
        ("JPY", 10),
    ]

    load(warehouse)
    row_counts = [
        warehouse.read(spec).count()
        for spec in (LANDING, FACT_RATES, MART, DIM_DATE, DIM_CURRENCY)
    ]
    assert row_counts == [0, 0, 0, 3, 2]


def test_fact_violating_key_constraints_is_not_written(spark, warehouse):
    single_df, duplicated_df = (
        make_df(spark, LANDING, [quote("USD", 0, 80)] * copies) for copies in (1, 2)
    )
    dimensions.update_dim_currency(warehouse, duplicated_df)
    with pytest.raises(ConstraintError, match="repeated"):
        facts.reload_fact(warehouse, duplicated_df)
    with pytest.raises(ConstraintError, match="miss a dimension"):
        facts.reload_fact(warehouse, single_df, require_calendar=True)
    assert not warehouse.table(FACT_RATES).exists()


def test_dim_currency_with_duplicate_code_is_not_written(spark, warehouse):
    currency_rows = [
        {"currency_key": key, "char_code": "USD", "name": "old", "is_active": True}
        for key in (1, 2)
    ]
    warehouse.table(DIM_CURRENCY).replace(make_df(spark, DIM_CURRENCY, currency_rows))
    with pytest.raises(ConstraintError, match=r"repeated \(char_code\)"):
        dimensions.update_dim_currency(
            warehouse, make_df(spark, LANDING, [quote("USD", 0, 80)])
        )
    assert collect_values(warehouse.read(DIM_CURRENCY), "name") == [("old",), ("old",)]


def test_precise_fact_quarantines_rows_with_missing_dimension_keys(spark, example):
    rows = [
        quote("CNY", 1, "11.00005", nominal=7),
        quote("CNY", 2, 1),
        quote("XXX", 1, 1),
        quote("XXX", 2, 1),
    ]
    facts.reload_precise_fact(example, make_df(spark, LANDING, rows))
    assert collect_values(
        example.read(FACT_EXCHANGE_RATE), "rate_value", "nominal"
    ) == [(Decimal("11.00005"), 7)]
    orphans = collect_values(
        example.read(facts.ORPHAN_QUOTES),
        "char_code",
        "missing_date",
        "missing_currency",
    )
    assert orphans == [("CNY", True, False), ("XXX", False, True), ("XXX", True, True)]


def test_incremental_moves_refresh_matches_full_rebuild(
    spark, warehouse, awkward_dir, tmp_path
):
    stage_rows = read_input_rows(awkward_dir, STAGE_RATES)
    raw_rows = read_input_rows(awkward_dir, RAW_RATES)
    for rows in (stage_rows, raw_rows):
        mart.refresh_moves(warehouse, make_df(spark, RAW_RATES, rows))
    assert (
        mart.refresh_moves(
            warehouse, make_df(spark, RAW_RATES, raw_rows[200:260])
        ).count()
        == 0
    )

    write_table(tmp_path, STAGE_RATES, by_hand.upsert_rows(stage_rows, raw_rows))
    moves_sql = f"SELECT rate_date AS full_date, char_code, {', '.join(MOVE_COLUMNS)} FROM ({load_sql('daily_moves')})"
    assert_same_rows(
        warehouse.read(mart.RATE_MOVES), run_duckdb_query(str(tmp_path), moves_sql)
    )


def test_daily_run_matches_reference_implementation(spark, data_dir, tmp_path):
    ingested_rows = by_hand.expected_raw_rows(read_input_rows(data_dir, RATE_DOCUMENTS))
    raw_rows = by_hand.upsert_rows(
        read_input_rows(data_dir, RAW_RATES), ingested_rows, load_dttm=FIXED_CLOCK
    )
    valid_rows = [row for row in raw_rows if len(row["num_code"]) <= 3]
    write_table(
        tmp_path,
        STAGE_RATES,
        by_hand.upsert_rows(read_input_rows(data_dir, STAGE_RATES), valid_rows),
    )
    assert_same_rows(
        daily_run.daily_warehouse_run(spark, data_dir),
        run_duckdb_query(str(tmp_path), load_sql("mart_of_stage")),
    )


def test_interrupted_daily_run_resumes_without_duplicates(spark, warehouse):
    rows = [
        document(1, 0, xml(element("USD", Value="10"))),
        document(
            2, 1, xml(element("USD", Value="30"), element("EUR", NumCode="12345"))
        ),
        # A synthetic truncated document.
        document(3, 2, b"<cut"),
    ]
    documents_df = make_df(spark, RATE_DOCUMENTS, rows)

    def run_until(path_part: str) -> None:
        with stopped_at(path_part):
            daily_run.run_day(warehouse, documents_df, make_timestamp(9))

    run_until("fact_rates/_commits/0000000002")
    assert warehouse.read(MART).count() == 0
    currency_rows = collect_rows(warehouse.read(DIM_CURRENCY))
    # Fail after the alerts are written but before the step is marked complete.
    run_until("000000/alerts")
    assert daily_run.run_day(warehouse, documents_df, make_timestamp(9)) == ["alerts"]
    assert daily_run.run_day(warehouse, documents_df, make_timestamp(9)) == []

    assert_same_rows(warehouse.read(DIM_CURRENCY), currency_rows)
    assert collect_values(warehouse.read(MART), "char_code", "rate_value") == [
        ("USD", 10),
        ("USD", 30),
    ]
    assert collect_values(warehouse.read(ALERT_LOG), "alert_id", "full_date") == [
        (1, day(1))
    ]
    assert collect_values(
        warehouse.read(daily_run.STAGE_REJECTS), "char_code", "reasons"
    ) == [("EUR", "num_code:too_long")]
