"""Currency conversion: forward-filled daily rates, cross rates, and conversion to roubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ratehouse.operators.lookups import lookup_join
from ratehouse.operators.series import (
    currency_date_window,
    latest_day,
    filter_valid_quotes,
)
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.settings import WATCHLIST
from ratehouse.sources.datasets import read_table
from ratehouse.sources.scratch import materialize


def forward_fill_rates(
    quotes: DataFrame, through: Column, since: Column | None = None
) -> DataFrame:
    """Return each currency's latest valid quote as of every `calendar_date`.

    Dates range from the currency's first valid quote, or `since` if later, to `through` inclusive.
    """
    series = filter_valid_quotes(quotes).withColumn(
        "next_date", lead("rate_date").over(currency_date_window())
    )
    start_date = col("rate_date") if since is None else greatest("rate_date", since)
    spans = series.withColumns(
        {
            "first_age": datediff(start_date, "rate_date"),
            "last_age": datediff(least(date_sub("next_date", 1), through), "rate_date"),
        }
    )
    filled = spans.filter("first_age <= last_age").withColumn(
        "age_days", explode(sequence("first_age", "last_age"))
    )
    return filled.select(
        "char_code",
        date_add("rate_date", "age_days").alias("calendar_date"),
        col("rate_date").alias("quote_date"),
        "nominal",
        "value",
        "age_days",
    )


def compute_cross_rates(
    quotes: DataFrame, base_codes: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Compute each currency's per-unit cross rate against every base currency quoted on the same day."""
    valid_quotes = filter_valid_quotes(quotes)
    base_rates = valid_quotes.filter(col("char_code").isin(list(base_codes))).select(
        "rate_date",
        col("char_code").alias("base_code"),
        col("unit_rate").alias("base_rate"),
    )
    # Broadcast the base rates (at most one row per base currency and day) to avoid shuffling the quotes.
    pairs = valid_quotes.join(broadcast(base_rates), "rate_date").filter(
        "char_code <> base_code"
    )
    return pairs.select(
        *QUOTE_KEY,
        "base_code",
        (col("unit_rate") / col("base_rate")).alias("cross_rate"),
    )


def convert_to_roubles(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `amount_rub` and `quote_date` to payments (char_code, pay_date, amount); both are null if no rate applies.

    The as-of join is an equi-join on currency and date against the forward-filled rates. The rates are broadcast if
    their measured size allows. Otherwise the join is salted, as payments may be skewed towards one currency and date.
    """
    (max_rate_date,) = quotes.agg(F.max("rate_date")).first()
    # Payments after the last quoted date use the rates in effect on that date.
    lookup_date = when(col("pay_date") > max_rate_date, lit(max_rate_date)).otherwise(
        col("pay_date")
    )
    start_date, end_date = payments.agg(F.min(lookup_date), F.max(lookup_date)).first()
    rates = forward_fill_rates(
        quotes, lit(end_date).cast("date"), lit(start_date).cast("date")
    ).select(
        "char_code",
        "calendar_date",
        "quote_date",
        (col("value").cast("double") / col("nominal")).alias("_rate"),
    )
    keyed = payments.withColumn("calendar_date", lookup_date)
    joined = lookup_join(
        keyed,
        materialize(rates),
        ["char_code", "calendar_date"],
        struct("*").cast("string"),
    )
    return joined.select(
        *payments.columns,
        "quote_date",
        (col("amount") * col("_rate")).alias("amount_rub"),
    )


def filled_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage rates for every currency and calendar day, forward-filled across outages and gaps."""
    stage = read_table(spark, data_dir, STAGE_RATES)
    return forward_fill_rates(stage, through=latest_day(stage))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cross rates, via the rouble, of every stage currency against each watchlist currency."""
    return compute_cross_rates(read_table(spark, data_dir, STAGE_RATES))
