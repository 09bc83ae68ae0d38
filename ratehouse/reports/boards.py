"""Dashboard reports on daily moves: latest rates, top movers, and per-unit moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lag,
    lit,
    row_number,
    when,
)

from ratehouse.functions.decimals import unit_change
from ratehouse.operators.series import (
    currency_date_window,
    daily_moves,
    latest_day,
    filter_valid_quotes,
)
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.settings import WATCHLIST
from ratehouse.sources.datasets import read_table


def get_latest_rates(
    quotes: DataFrame, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Return each currency's latest quote and move, and how many days it lags the overall latest date."""
    # The rank filter also runs before the shuffle, so each task shuffles only two rows per currency.
    recency_rank = row_number().over(currency_date_window(desc("rate_date")))
    latest_two_quotes = quotes.withColumn("recency", recency_rank).filter(
        "recency <= 2"
    )
    return (
        daily_moves(latest_two_quotes)
        .filter("recency = 1")
        .select(
            "char_code",
            "rate_date",
            "name",
            "nominal",
            "rate_value",
            "rate_prev",
            "rate_change_pct",
            datediff(latest_day(quotes), "rate_date").alias("days_behind"),
            col("char_code").isin(list(watchlist)).alias("on_watchlist"),
        )
    )


def rank_top_movers(quotes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's `top_n` gainers and losers. Each task applies the limit locally before the shuffle by day."""
    ratio = col("rate_change_pct")
    moves = daily_moves(quotes).withColumn(
        "direction", when(ratio > 0, "up").when(ratio < 0, "down")
    )
    window = Window.partitionBy("rate_date", "direction").orderBy(
        F.abs(ratio).desc(), "char_code"
    )
    ranked = (
        moves.filter(ratio != 0)
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
    )
    return ranked.select(
        "rate_date", "direction", "place", "char_code", "rate_value", "rate_change_pct"
    )


def compute_unit_moves(quotes: DataFrame) -> DataFrame:
    """Compute each valid quote's per-unit rate and move in exact decimals, so a nominal change alone is not a move."""
    lag_cols = {
        f"prev_{name}": lag(name).over(currency_date_window())
        for name in ("rate_date", "value", "nominal")
    }
    change = unit_change(
        col("value"), col("nominal"), col("prev_value"), col("prev_nominal")
    )
    # Widening the dividend gives the quotient scale 26, enough to round correctly to scale 10 for any nominal.
    unit_rate = (col("value").cast("decimal(28,16)") / col("nominal")).cast(
        "decimal(22,10)"
    )
    return (
        filter_valid_quotes(quotes)
        .withColumns(lag_cols)
        .select(
            *QUOTE_KEY,
            "nominal",
            unit_rate.alias("unit_rate"),
            col("prev_rate_date").alias("prev_date"),
            change.alias("unit_change"),
            coalesce(col("nominal") != col("prev_nominal"), lit(False)).alias(
                "nominal_changed"
            ),
        )
    )


def latest_rate_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest rate and move of every currency in the stage table, for the dashboard's front page."""
    return get_latest_rates(read_table(spark, data_dir, STAGE_RATES))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top five gainers and top five losers in the stage table."""
    return rank_top_movers(read_table(spark, data_dir, STAGE_RATES))


def unit_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of per-unit rates and moves from the stage table."""
    return compute_unit_moves(read_table(spark, data_dir, STAGE_RATES))
