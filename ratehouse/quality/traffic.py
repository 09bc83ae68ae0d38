"""Replication traffic volume, skew and lag, measured with mergeable sketches and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    try_subtract,
    unix_millis,
    xxhash64,
)

from ratehouse.functions.dates import utc_date
from ratehouse.functions.json_values import json_integer, parse_object
from ratehouse.operators.changes import filter_rate_changes
from ratehouse.operators.execution import repartition_for_parallelism, with_computed
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, TOPIC_RECORDS
from ratehouse.settings import QUANTILE_ACCURACY
from ratehouse.sources.datasets import read_table

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def estimate_distinct_changed_keys(changes: DataFrame) -> DataFrame:
    """Estimate the number of distinct quotes and currencies changed per UTC day, per month and overall.

    HyperLogLog sketches are built once, grouped by day, then merged for the monthly and overall estimates.
    """
    daily_sketches = changes.groupBy(utc_date(col("committed_at")).alias("day")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg(xxhash64(*QUOTE_KEY), SKETCH_BITS).alias("quotes"),
        hll_sketch_agg(xxhash64("char_code"), SKETCH_BITS).alias("currencies"),
    )
    periods = array(
        date_format("day", "yyyy-MM-dd"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("quotes", "currencies")
            ],
        )
    )


def find_heavy_hitters(changes: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find currency codes that account for at least `min_percent` of a UTC month's deliveries.

    Counts per month and code are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    events = changes.select(
        trunc(utc_date(col("committed_at")), "month").alias("month_start"), "char_code"
    )
    counts = events.groupBy("month_start", "char_code").agg(
        count("*").alias("estimated_rows")
    )
    totals = counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    is_heavy_hitter = col("estimated_rows") * 100 >= col("month_rows") * min_percent
    # The totals have one row per month, so they are safe to broadcast.
    return counts.join(broadcast(totals), "month_start").filter(is_heavy_hitter)


def compute_delivery_lag(records: DataFrame) -> DataFrame:
    """Compute percentiles of the lag from source commit to topic append, per UTC day and topic partition."""
    projected = repartition_for_parallelism(
        records.select("appended_at", "topic_partition", "record_value")
    )
    parsed = projected.withColumn("body", parse_object(col("record_value"), ["ts_ms"]))
    timestamped = with_computed(
        parsed, {"ts_ms": json_integer(col("body.ts_ms"), "bigint")}
    ).filter("ts_ms >= 0")
    lag_ms = try_subtract(unix_millis("appended_at"), col("ts_ms"))
    percentiles = percentile_approx(lag_ms, [0.5, 0.99], QUANTILE_ACCURACY)
    return timestamped.groupBy(
        utc_date(col("appended_at")).alias("appended_date"), "topic_partition"
    ).agg(
        count("*").alias("records"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p99_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct quote and currency counts in the change log per day, per month and overall."""
    return estimate_distinct_changed_keys(
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    )


def approx_hot_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the currencies that dominate each month's replication traffic."""
    return find_heavy_hitters(
        filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES))
    )


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily replication lag from source commit to the topic."""
    return compute_delivery_lag(read_table(spark, data_dir, TOPIC_RECORDS))
