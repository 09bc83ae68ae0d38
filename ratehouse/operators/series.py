"""Per-currency time series operations: rate changes, unit rates, log returns and consecutive runs.

Inputs have one row per currency and day, so each window partition is bounded by the number of calendar days
regardless of table size. Steps that partition by currency share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    ln,
    row_number,
    struct,
)

from ratehouse.functions.decimals import to_decimal_scale4, rounded_ratio, unit_rate

# An absolute log return above this threshold is treated as a bad tick, such as a misplaced decimal point.
BAD_TICK_THRESHOLD = 0.5

# Minimum number of observations required for per-currency statistics.
MIN_OBSERVATIONS = 30


def currency_date_window(date_col: str | Column = "rate_date") -> WindowSpec:
    """Return a window partitioned by currency and ordered by date."""
    return Window.partitionBy("char_code").orderBy(date_col)


def cumulative_window() -> WindowSpec:
    """Return a per-currency window from the first row through the current row."""
    return currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def latest_day(df: DataFrame, date_col: str = "rate_date") -> Column:
    """Return the latest date across all currencies as a scalar subquery, which is null for empty input."""
    return df.select(F.max(date_col)).scalar()


def with_rate_changes(rates: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous `rate_value` in the window, regardless of date gaps, and the absolute and relative change."""
    change = col("rate_value") - col("rate_prev")
    return rates.withColumn("rate_prev", lag("rate_value").over(window)).withColumns(
        {
            "rate_change_abs": to_decimal_scale4(change),
            "rate_change_pct": rounded_ratio(change, col("rate_prev")),
        }
    )


def daily_moves(quotes: DataFrame) -> DataFrame:
    """Add each quote's rate and rate change as in the mart: four decimal places, not divided by nominal."""
    return with_rate_changes(
        quotes.withColumn("rate_value", to_decimal_scale4(col("value"))),
        currency_date_window(),
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive value and nominal, and add their `unit_rate`."""
    valid_quotes = quotes.filter((col("value") > 0) & (col("nominal") > 0))
    return valid_quotes.withColumn("unit_rate", unit_rate(col("value"), col("nominal")))


def compute_log_returns(quotes: DataFrame) -> DataFrame:
    """Return valid quotes with the `log_return` of their unit rate, which is null for each currency's first quote."""
    return filter_valid_quotes(quotes).withColumn(
        "log_return",
        ln(col("unit_rate") / lag("unit_rate").over(currency_date_window())),
    )


def compute_clean_returns(quotes: DataFrame) -> DataFrame:
    """Return (char_code, rate_date, log_return), excluding null returns and bad ticks."""
    return (
        compute_log_returns(quotes)
        .filter(F.abs("log_return") <= BAD_TICK_THRESHOLD)
        .select("char_code", "rate_date", "log_return")
    )


def find_consecutive_runs(quotes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per maximal run of a currency's consecutive quotes with equal `columns` (gaps and islands).

    Each row has the run's values, its 1-based `run` number, `first_date`, `last_date`, the number of `quotes`, and
    `next_date`, the start date of the next run.
    """
    full_window = currency_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_values = struct(*columns)
    run_starts = quotes.select(
        "char_code",
        "rate_date",
        *columns,
        row_number().over(currency_date_window()).alias("position"),
        lag("rate_date").over(currency_date_window()).alias("prev_date"),
        lag(run_values)
        .over(currency_date_window())
        .eqNullSafe(run_values)
        .alias("continues"),
        count("*").over(full_window).alias("series_quotes"),
        F.max("rate_date").over(full_window).alias("series_end"),
    ).filter(~col("continues"))
    next_position = coalesce(
        lead("position").over(currency_date_window()), col("series_quotes") + 1
    )
    return run_starts.select(
        "char_code",
        *columns,
        row_number().over(currency_date_window()).alias("run"),
        col("rate_date").alias("first_date"),
        coalesce(lead("prev_date").over(currency_date_window()), "series_end").alias(
            "last_date"
        ),
        (next_position - col("position")).alias("quotes"),
        lead("rate_date").over(currency_date_window()).alias("next_date"),
    )
