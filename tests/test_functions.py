from __future__ import annotations

import math
import random
from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from ratehouse.functions import dates, decimals
from tests.support import make_arrow_table, collect_rows


def evaluate(spark, expression, **columns: tuple[str, list]) -> list:
    """Evaluate the expression for each row of the input columns, given as (type, values) pairs."""
    rows = [
        dict(zip(columns, values))
        for values in zip(*[values for _, values in columns.values()])
    ]
    df = spark.createDataFrame(
        make_arrow_table({name: dtype for name, (dtype, _) in columns.items()}, rows)
    )
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def test_rounded_ratio_matches_exact_fraction_rounded_once(spark):
    def expected_ratio(numerator: Decimal, denominator: Decimal) -> Decimal | None:
        if denominator == 0:
            return None
        ratio = Fraction(numerator) / Fraction(denominator)
        millionths = math.floor(abs(ratio) * 10**6 + Fraction(1, 2))
        return (
            Decimal(millionths if ratio >= 0 else -millionths).scaleb(-6)
            if millionths < 10**18
            else None
        )

    rng = random.Random(0)
    bounds = [10 ** rng.randint(0, 18) - 1 for _ in range(6000)]
    unscaled = [rng.randint(-bound, bound) for bound in bounds]
    unscaled += [
        1,
        2_000_000,
        -1,
        2_000_000,
        10**11,
        2 * 10**17 + 1,
        10**12,
        1,
        10**12 - 1,
        1,
    ]
    # Cover quotients at, just below and just above a rounding tie at six decimal places.
    for half_millionths in (3, 20_001, 19_999_999_999):
        unscaled += [
            value
            for delta in (-1, 0, 1)
            for value in (half_millionths * 10**7 + delta, 2 * 10**13)
        ]
    numerators, denominators = (
        [Decimal(value).scaleb(-4) for value in unscaled[start::2]] for start in (0, 1)
    )
    ratio = decimals.rounded_ratio(col("a"), col("b"))
    actual = evaluate(
        spark, ratio, a=("decimal(18,4)", numerators), b=("decimal(18,4)", denominators)
    )
    assert actual == [expected_ratio(a, b) for a, b in zip(numerators, denominators)]


def test_equal_unit_rates_are_identical_doubles(spark):
    values = [Decimal(text) for text in ("0.1", "0.3", "0.7", "1000")]
    nominals = [1, 3, 7, 10_000]
    rate = decimals.unit_rate(col("value"), col("nominal"))
    assert (
        evaluate(
            spark, rate, value=("decimal(18,6)", values), nominal=("int", nominals)
        )
        == [0.1] * 4
    )


def test_timestamps_round_trip_regardless_of_session_time_zone(spark):
    # The second wall-clock time falls in a daylight saving gap in the session time zone.
    texts = [
        "2025-11-20T06:00:00.000000Z",
        "2026-03-08T02:30:00.000120Z",
        "1969-12-31T23:59:59.999999Z",
    ]
    timestamps = [
        datetime.fromisoformat(text[:-1]).replace(tzinfo=timezone.utc) for text in texts
    ]
    assert (
        evaluate(spark, dates.format_timestamp(col("at")), at=("timestamp", timestamps))
        == texts
    )
    assert (
        evaluate(spark, dates.parse_timestamp(col("text")), text=("string", texts))
        == timestamps
    )
    assert evaluate(spark, dates.utc_date(col("at")), at=("timestamp", timestamps)) == [
        ts.date() for ts in timestamps
    ]
