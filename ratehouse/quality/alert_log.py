"""Alert log quality checks: deduplication, revalidation against corrected rates, and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    expr,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)

from ratehouse.functions.decimals import unit_change
from ratehouse.operators.series import currency_date_window, daily_moves
from ratehouse.plans.alerts import ALERT_QUOTE_KEY, RULE_NAME
from ratehouse.schemas import ALERT_LOG, QUOTE_KEY, STAGE_RATES, TableSpec
from ratehouse.settings import LARGE_MOVE, QUANTILE_ACCURACY, WATCHLIST
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

CANDIDATE_THRESHOLDS = tuple(
    Decimal(text) for text in ("0.01", "0.02", "0.05", "0.10", "2.00")
)

DISTINCT_ALERTS = TableSpec(
    "alerts",
    "distinct_alerts",
    {
        **ALERT_LOG.columns,
        "entries": "bigint",
        "last_alert_dttm": "timestamp",
        "rate_differs": "boolean",
    },
    key=(*ALERT_QUOTE_KEY, "rule_name"),
)


def deduplicate_alert_entries(alert_log: DataFrame) -> DataFrame:
    """Keep the earliest entry per quote and rule, adding summary columns for the duplicates created by reruns."""
    order_cols = ["alert_dttm", "alert_id"]
    value_cols = [
        name
        for name in alert_log.columns
        if name not in (*DISTINCT_ALERTS.key, *order_cols)
    ]
    aggregated = alert_log.groupBy(*DISTINCT_ALERTS.key).agg(
        F.min(struct(*order_cols, *value_cols)).alias("kept"),
        count("*").alias("entries"),
        F.max("alert_dttm").alias("last_alert_dttm"),
        (F.min("rate_value") != F.max("rate_value")).alias("rate_differs"),
    )
    return aggregated.select("*", "kept.*").select(*DISTINCT_ALERTS.columns)


def review_alerts(
    alert_log: DataFrame,
    quotes: DataFrame,
    threshold: Decimal = LARGE_MOVE,
    rule_name: str = RULE_NAME,
) -> DataFrame:
    """Revalidate the rule's alerts against the current quotes and assign each a `verdict`."""
    current_moves = daily_moves(quotes).select(
        col("rate_date").alias("full_date"),
        "char_code",
        col("rate_value").alias("current_rate"),
        col("rate_prev").alias("current_prev"),
        col("rate_change_pct").alias("current_ratio"),
    )
    verdict = (
        when(col("current_rate").isNull(), "no_quote")
        .when(
            col("current_ratio").isNull() | (F.abs("current_ratio") < lit(threshold)),
            "withdrawn",
        )
        .when(
            expr("rate_value <=> current_rate AND rate_prev <=> current_prev"),
            "confirmed",
        )
        .otherwise("restated")
    )
    alerts = alert_log.filter(col("rule_name") == rule_name)
    # Pre-filter with a semi join: few quotes have alerts, and an outer join cannot drop the rest before the shuffle.
    alerted_moves = current_moves.join(
        alerts.select(*ALERT_QUOTE_KEY).distinct(), list(ALERT_QUOTE_KEY), "left_semi"
    )
    joined = alerts.join(alerted_moves, list(ALERT_QUOTE_KEY), "left")
    return joined.select(
        "alert_id",
        *ALERT_QUOTE_KEY,
        "current_rate",
        "current_ratio",
        verdict.alias("verdict"),
    )


def classify_nominal_changes(
    quotes: DataFrame, threshold: Decimal = LARGE_MOVE
) -> DataFrame:
    """Return each change in a currency's nominal, with the move reported by the mart and the actual per-unit move.

    `effect` is the impact on the alert rule: false_alert, hidden_move or none. The per-unit move requires a positive
    value and nominal on both days; otherwise it is null and the effect is none.
    """
    lag_cols = {
        f"prev_{name}": lag(name).over(currency_date_window())
        for name in ("value", "nominal")
    }
    changes = (
        daily_moves(quotes).withColumns(lag_cols).filter("nominal <> prev_nominal")
    )
    operands = [
        col(name) for name in ("value", "nominal", "prev_value", "prev_nominal")
    ]
    unit_move = when(least(*operands) > 0, unit_change(*operands))
    fires, should_fire = (
        F.abs(name) >= lit(threshold) for name in ("rate_change_pct", "unit_change")
    )
    effect = (
        when(fires & ~should_fire, "false_alert")
        .when(should_fire & ~fires, "hidden_move")
        .otherwise("none")
    )
    return changes.withColumn("unit_change", unit_move).select(
        *QUOTE_KEY,
        "prev_nominal",
        "nominal",
        "rate_change_pct",
        "unit_change",
        effect.alias("effect"),
    )


def sweep_thresholds(
    quotes: DataFrame,
    thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Backtest each threshold, counting alerts, alerted currencies and watchlist alerts per month."""
    abs_move = F.abs("rate_change_pct")
    # Aggregate per currency first to reuse the window's partitioning and avoid a distinct count.
    per_currency = (
        daily_moves(quotes)
        .groupBy("char_code", trunc("rate_date", "month").alias("month_start"))
        .agg(
            count(abs_move).alias("moves"),
            array(
                *[count_if(abs_move >= lit(threshold)) for threshold in thresholds]
            ).alias("alerts"),
        )
        .withColumn("threshold", array(*[lit(threshold) for threshold in thresholds]))
        .select(
            "char_code",
            "month_start",
            "moves",
            inline(arrays_zip("threshold", "alerts")),
        )
    )
    return per_currency.groupBy("month_start", "threshold").agg(
        F.sum("moves").alias("moves"),
        F.sum("alerts").alias("alerts"),
        count_if(col("alerts") > 0).alias("currencies"),
        F.sum(
            when(col("char_code").isin(list(watchlist)), col("alerts")).otherwise(0)
        ).alias("watchlist_alerts"),
    )


def compute_move_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of absolute daily moves, per month and overall (`all`)."""
    moves = daily_moves(quotes).withColumns(
        {"month": trunc("rate_date", "month"), "size": F.abs("rate_change_pct")}
    )
    percentiles = percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    period_stats = moves.rollup("month").agg(
        count("size").alias("moves"),
        *[percentiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )
    period = coalesce(date_format("month", "yyyy-MM"), lit("all"))
    return period_stats.filter("moves > 0").select(
        period.alias("period"), "moves", "p50", "p90", "p99"
    )


def dedupe_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rerun duplicates from the alert log, keeping the earliest entry."""
    deduplicated = deduplicate_alert_entries(read_table(spark, data_dir, ALERT_LOG))
    stored = Warehouse.trial(spark, data_dir).store(DISTINCT_ALERTS, deduplicated)
    alert_cols = ["alert_id", "alert_dttm", "rate_value", "rate_change_pct"]
    return stored.select(
        *DISTINCT_ALERTS.key, *alert_cols, "entries", "last_alert_dttm", "rate_differs"
    )


def audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged alerts are confirmed, restated or invalidated by the corrected stage rates."""
    return review_alerts(
        read_table(spark, data_dir, ALERT_LOG), read_table(spark, data_dir, STAGE_RATES)
    )


def nominal_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each nominal change in the stage table causes a false positive or negative in the 2% rule."""
    return classify_nominal_changes(read_table(spark, data_dir, STAGE_RATES))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts each candidate threshold would have raised per month on the stage quotes."""
    sweep = sweep_thresholds(read_table(spark, data_dir, STAGE_RATES))
    return sweep.withColumn("threshold", col("threshold").cast("decimal(4,2)"))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of absolute daily moves in the stage table, to help choose a threshold."""
    return compute_move_quantiles(read_table(spark, data_dir, STAGE_RATES))
