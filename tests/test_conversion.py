from __future__ import annotations

import pytest

from ratehouse.reports.conversion import convert_to_roubles
from ratehouse.schemas import STAGE_RATES
from tests.support import day, make_df, quote, collect_values

QUOTES = [
    quote("USD", 0, 80),
    quote("USD", 3, 0),
    quote("USD", 5, 900, nominal=10),
    quote("EUR", 9, 100),
]

# (char_code, pay_date, amount, expected quote_date, expected amount_rub)
PAYMENTS = [
    ("USD", day(4), 2.0, day(0), 160.0),
    ("USD", day(-1), 2.0, None, None),
    ("USD", day(5), 2.0, day(5), 180.0),
    ("USD", day(5000), -1.0, day(5), -90.0),
    ("USD", day(0), None, day(0), None),
    ("USD", None, 2.0, None, None),
    ("usd", day(5), 2.0, None, None),
    (None, day(5), 2.0, None, None),
]


def collect_converted_payments(
    spark, payments: list[tuple], quotes: list[dict]
) -> list[tuple]:
    rows = [(payment_id, *payment[:3]) for payment_id, payment in enumerate(payments)]
    payments_df = spark.createDataFrame(
        rows, "id int, char_code string, pay_date date, amount double"
    )
    result = convert_to_roubles(payments_df, make_df(spark, STAGE_RATES, quotes))
    return [row[1:] for row in collect_values(result, "id", "quote_date", "amount_rub")]


@pytest.mark.parametrize("count", [0, 1, len(PAYMENTS)])
def test_conversion_uses_latest_valid_quote_as_of_payment_date(spark, count):
    assert collect_converted_payments(spark, PAYMENTS[:count], QUOTES) == [
        payment[3:] for payment in PAYMENTS[:count]
    ]


def test_conversion_returns_nulls_without_quotes(spark):
    assert collect_converted_payments(spark, PAYMENTS, []) == [(None, None)] * len(
        PAYMENTS
    )
