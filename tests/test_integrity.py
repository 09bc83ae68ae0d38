from __future__ import annotations

from decimal import Decimal

import pytest

from ratehouse.operators.constraints import ColumnConstraint, not_null
from ratehouse.quality.alert_log import classify_nominal_changes
from ratehouse.quality.feed import find_late_loads
from ratehouse.quality.integrity import check_columns, check_unique_keys
from ratehouse.schemas import RATE_CHANGES, RAW_RATES, STAGE_EXPORT
from tests.support import (
    make_change,
    day,
    make_df,
    make_timestamp,
    quote,
    collect_values,
    make_wire_quote,
    write_table,
)


@pytest.fixture
def export_dir(spark, tmp_path) -> str:
    rows = [
        make_wire_quote("USD", 0, 80.0),
        make_wire_quote("USD", 0, 80.0),
        make_wire_quote("EUR", 0, 90.0),
        make_wire_quote("EUR", 1, -1.0, num_code=None),
    ]
    write_table(tmp_path, STAGE_EXPORT, rows)
    return str(tmp_path)


def test_check_columns_accepts_custom_constraints(spark, export_dir):
    rules = [
        ColumnConstraint("value", "not_positive", lambda value: value <= 0),
        not_null("num_code"),
    ]
    assert check_columns(spark, export_dir).count() == 0
    assert collect_values(check_columns(spark, export_dir, rules), "reasons") == [
        ("num_code:null,value:not_positive",)
    ]


def test_check_unique_keys_accepts_custom_key(spark, export_dir):
    duplicates = check_unique_keys(spark, export_dir, key=["char_code"])
    assert collect_values(duplicates, "*") == [
        ("EUR", 2, 2, True),
        ("USD", 2, 1, False),
    ]


def test_zero_nominal_is_not_classified_as_hidden_move(spark):
    daily_rates = [(5, 1000), (5, 0), (5, 1000), (50, 10_000), (50, 1000), (0, 10)]
    rows = [
        quote("GAM", day_offset, value, nominal=nominal)
        for day_offset, (value, nominal) in enumerate(daily_rates)
    ]
    assert collect_values(
        classify_nominal_changes(make_df(spark, RAW_RATES, rows)),
        "rate_date",
        "unit_change",
        "effect",
    ) == [
        (day(1), None, "none"),
        (day(2), None, "none"),
        (day(3), Decimal(0), "false_alert"),
        (day(4), Decimal(9), "hidden_move"),
        (day(5), None, "none"),
    ]


def test_on_time_quote_is_not_flagged_late_after_reload(spark):
    raw = [
        quote(code, 0, 80, load_dttm=make_timestamp(5))
        for code in ("USD", "EUR", "CNY", "AUD")
    ] + [quote("GBP", 0, 99)]
    changes = [
        make_change(1, "c", "USD", 0, 80.0, committed_at=make_timestamp(1, hours=7)),
        make_change(2, "u", "USD", 0, 80.0, committed_at=make_timestamp(5)),
        make_change(
            3, "c", "EUR", 0, 80.0, committed_at=make_timestamp(1, hours=7, seconds=1)
        ),
        make_change(4, "r", "CNY", 0, 80.0, committed_at=make_timestamp(3)),
    ]
    late_loads = find_late_loads(
        make_df(spark, RAW_RATES, raw), make_df(spark, RATE_CHANGES, changes)
    )
    assert collect_values(
        late_loads, "quotes", "late_quotes", "late_on_watchlist", "rewritten_later"
    ) == [(5, 2, 1, 2)]
