"""Feed quality checks: date gaps, stale quotes, outliers and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lead,
    least,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ratehouse.functions.dates import parse_timestamp, utc_day_start
from ratehouse.operators.changes import WRITE_OPS, filter_rate_changes
from ratehouse.operators.execution import with_computed
from ratehouse.operators.series import (
    MIN_OBSERVATIONS,
    currency_date_window,
    daily_moves,
    find_consecutive_runs,
)
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, RAW_RATES, STAGE_RATES
from ratehouse.settings import ALERT_DELAY, WATCHLIST
from ratehouse.sources.datasets import read_table


def find_gaps(quotes: DataFrame) -> DataFrame:
    """Find each currency's missing date ranges between its first quote and the table's latest date.

    `outage_days` counts the days in a gap on which no currency has a row.
    """
    # One row per quoted date. Day numbers skip outages, so their difference counts only non-outage days.
    quoted_dates = quotes.select("rate_date").distinct()
    date_window = Window.orderBy("rate_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_dates = quoted_dates.withColumn(
        "day_number", row_number().over(date_window)
    ).withColumns(
        {
            "end_date": date_add(F.max("rate_date").over(unbounded_window), 1),
            "end_number": F.max("day_number").over(unbounded_window) + 1,
        }
    )
    intervals = quotes.select(*QUOTE_KEY).join(broadcast(numbered_dates), "rate_date")
    intervals = intervals.withColumns(
        {
            "next_date": coalesce(
                lead("rate_date").over(currency_date_window()), "end_date"
            ),
            "next_number": coalesce(
                lead("day_number").over(currency_date_window()), "end_number"
            ),
        }
    )
    days_apart = datediff("next_date", "rate_date")
    return intervals.filter(days_apart > 1).select(
        "char_code",
        date_add("rate_date", 1).alias("gap_start"),
        date_sub("next_date", 1).alias("gap_end"),
        (days_apart - 1).alias("missing_days"),
        (days_apart - (col("next_number") - col("day_number"))).alias("outage_days"),
        (col("next_date") == col("end_date")).alias("is_open"),
    )


def find_stale_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of at least `min_quotes` identical quotes. A run of three is expected over a weekend."""
    runs = find_consecutive_runs(quotes, "value", "nominal").filter(
        col("quotes") >= min_quotes
    )
    return runs.select(
        "char_code",
        "first_date",
        "last_date",
        col("quotes").cast("int"),
        "value",
        "nominal",
        col("next_date").isNull().alias("is_ongoing"),
    )


def find_outliers(quotes: DataFrame, mad_threshold: int = 20) -> DataFrame:
    """Find moves more than `mad_threshold` median absolute deviations (MAD) from their currency's median move."""

    def lower_median(values: Column) -> Column:
        return get(sort_array(values), shiftright(size("moves") - 1, 1))

    def abs_deviation(ratio: Column) -> Column:
        return F.abs(ratio - col("median_ratio"))

    ratios = daily_moves(quotes).withColumnRenamed("rate_change_pct", "ratio")
    move = when(col("ratio").isNotNull(), struct("rate_date", "ratio"))
    # A currency has at most one move per day, so the collected array is bounded by the number of days.
    series = (
        ratios.groupBy("char_code")
        .agg(collect_list(move).alias("moves"))
        .filter(size("moves") >= MIN_OBSERVATIONS)
        .withColumn("median_ratio", lower_median(col("moves.ratio")))
    )
    series = with_computed(
        series,
        {"median_deviation": lower_median(transform("moves.ratio", abs_deviation))},
    )
    moves = series.filter("median_deviation > 0").select("*", inline("moves"))
    outliers = moves.filter(
        abs_deviation(col("ratio")) > col("median_deviation") * mad_threshold
    )
    return outliers.select(*QUOTE_KEY, "ratio", "median_ratio", "median_deviation")


def find_late_loads(
    quotes: DataFrame,
    changes: DataFrame,
    delay: timedelta = ALERT_DELAY,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Count, per day, quotes that first arrived after the alert run and on-time quotes that were rewritten after it.

    Every write resets `load_dttm`, so the arrival time is the earliest of `load_dttm` and the quote's writes in the
    change log. A snapshot event is not a write, but it carries the timestamp of the last write before it.
    """
    snapshot_load_time = when(
        col("op") == "r", parse_timestamp(col("after_row.load_dttm"))
    )
    first_write = F.min(least("committed_at", snapshot_load_time)).alias("first_write")
    first_writes = (
        changes.filter(col("op").isin(*WRITE_OPS)).groupBy(*QUOTE_KEY).agg(first_write)
    )
    arrived_at = least("load_dttm", "first_write")
    due_at = utc_day_start(col("rate_date"), delay)
    by_date = quotes.join(first_writes, list(QUOTE_KEY), "left").groupBy(
        "rate_date", due_at.alias("due_at")
    )
    return by_date.agg(
        count("*").alias("quotes"),
        count_if(arrived_at > due_at).alias("late_quotes"),
        count_if((arrived_at > due_at) & col("char_code").isin(list(watchlist))).alias(
            "late_on_watchlist"
        ),
        count_if((arrived_at <= due_at) & (col("load_dttm") > due_at)).alias(
            "rewritten_later"
        ),
        F.min(arrived_at).alias("first_arrival"),
        F.max(arrived_at).alias("last_arrival"),
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each currency's missing days in the stage table, and how many were feed-wide outages."""
    return find_gaps(read_table(spark, data_dir, STAGE_RATES))


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of stage quotes that stay unchanged for longer than a weekend would explain."""
    return find_stale_runs(read_table(spark, data_dir, STAGE_RATES))


def outlier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely bad quotes in the stage table, using medians so that outliers cannot mask each other."""
    return find_outliers(read_table(spark, data_dir, STAGE_RATES))


def load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's raw quotes were loaded before the morning alert run."""
    return find_late_loads(
        read_table(spark, data_dir, RAW_RATES),
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES)),
    )
