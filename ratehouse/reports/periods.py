"""Period reports: monthly OHLC bars, accounting averages, and growth over lookback periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from ratehouse.functions.dates import is_weekend
from ratehouse.operators.series import currency_date_window, filter_valid_quotes
from ratehouse.plans.star_schema import StarSchema
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.sources.datasets import read_table

PERIOD_KINDS = ("month", "quarter", "year")


def compute_monthly_ohlc(rates: DataFrame) -> DataFrame:
    """Compute open, high, low and close per currency and month from (char_code, full_date, rate_value) rows."""
    # Take the high as the minimum negated rate so that ties resolve to the earliest date, as they do for the low.
    high = F.min(struct((-col("rate_value")).alias("negated"), "full_date"))
    low = F.min(struct("rate_value", "full_date"))
    bars = rates.groupBy(
        "char_code", trunc("full_date", "month").alias("month_start")
    ).agg(
        min_by("rate_value", "full_date").alias("open_rate"),
        F.max("rate_value").alias("high_rate"),
        F.min("rate_value").alias("low_rate"),
        max_by("rate_value", "full_date").alias("close_rate"),
        high["full_date"].alias("high_date"),
        low["full_date"].alias("low_date"),
        count("*").alias("quotes"),
    )
    month_window = currency_date_window("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return bars.withColumn(
        "prev_close", when(is_consecutive_month, lag("close_rate").over(month_window))
    )


def compute_accounting_rates(quotes: DataFrame) -> DataFrame:
    """Compute average and closing unit rates per currency and month, and roll the months up to quarters and years."""
    weekday_rate = when(~is_weekend(col("rate_date")), col("unit_rate"))
    monthly = (
        filter_valid_quotes(quotes)
        .groupBy("char_code", trunc("rate_date", "month").alias("month"))
        .agg(
            count("*").alias("quotes"),
            F.sum("unit_rate").alias("total"),
            count(weekday_rate).alias("weekdays"),
            F.sum(weekday_rate).alias("weekday_total"),
            max_by("unit_rate", "rate_date").alias("closing_rate"),
        )
    )
    periods = [
        struct(
            lit(kind).alias("period_kind"), trunc("month", kind).alias("period_start")
        )
        for kind in PERIOD_KINDS
    ]
    return (
        monthly.select("*", inline(array(*periods)))
        .groupBy("char_code", "period_kind", "period_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            (F.sum("total") / F.sum("quotes")).alias("average_rate"),
            try_divide(F.sum("weekday_total"), F.sum("weekdays")).alias(
                "weekday_average"
            ),
            max_by("closing_rate", "month").alias("closing_rate"),
        )
    )


def compute_growth_factors(
    quotes: DataFrame, lookback_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Divide each unit rate by the rate in effect at each `lookback_days` offset and at the previous year end.

    The as-of lookups are expanding frames over one window, so they share a single shuffle and sort and need no join.
    """
    window = currency_date_window("day")
    rate = col("unit_rate")
    is_first_of_year = year(lag("rate_date").over(window)) < year("rate_date")
    valid_quotes = filter_valid_quotes(quotes).withColumn("day", unix_date("rate_date"))
    series = valid_quotes.withColumn(
        "year_end_rate", when(is_first_of_year, lag(rate).over(window))
    )
    baselines = {
        f"{n}d": last(rate).over(window.rangeBetween(Window.unboundedPreceding, -n))
        for n in lookback_days
    }
    baselines["ytd"] = last("year_end_rate", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.select(
        *QUOTE_KEY,
        rate,
        *[(rate / base).alias(f"growth_{name}") for name, base in baselines.items()],
    )


def monthly_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly OHLC bars for every currency in the star schema, for charts and month-end reporting."""
    return compute_monthly_ohlc(StarSchema.in_folder(spark, data_dir).quotes())


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average and closing stage rates for every accounting period in one table."""
    return compute_accounting_rates(read_table(spark, data_dir, STAGE_RATES))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7-day, 30-day, 365-day and year-to-date growth factors for the stage quotes."""
    return compute_growth_factors(read_table(spark, data_dir, STAGE_RATES))
