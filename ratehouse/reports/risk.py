"""Per-currency risk metrics: rolling statistics, EWMA volatility, alert bands, drawdowns and value at risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, struct, unix_date, when

from ratehouse.functions.decimals import (
    fraction_sort_key,
    to_millionths,
    unit_rate,
    unit_rate_sort_key,
)
from ratehouse.operators.series import (
    BAD_TICK_THRESHOLD,
    MIN_OBSERVATIONS,
    currency_date_window,
    compute_clean_returns,
    compute_log_returns,
    cumulative_window,
    filter_valid_quotes,
)
from ratehouse.operators.series_batches import SeriesBatch, map_series
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.sources.datasets import read_table

_WINDOWS_PER_CHUNK = 4_096

# Well above the relative rounding error of a few double-precision operations.
_FLOAT_TOLERANCE = 1e-12


def compute_rolling_statistics(quotes: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the unit rate's mean, range and volatility over the `window_days` calendar days up to each valid quote.

    A Spark sliding window frame would re-aggregate the full window for every row, which is several times slower.
    """

    def compute_batch_statistics(batch: SeriesBatch) -> dict:
        # Offset each series on a shared time axis so that no window overlaps the previous series.
        time = (batch.series << 33) + batch.days
        ends = np.arange(len(time)) + 1
        starts = np.searchsorted(time, time - window_days, side="right")
        bounds = np.column_stack([starts, ends]).ravel()

        def reduce_windows(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            # Drop every second result, which spans from one window's end to the next window's start.
            return ufunc.reduceat(np.append(values, 0.0), bounds)[::2]

        rates = batch.rows["unit_rate"].to_numpy()
        has_return = ~np.isnan(batch.returns)
        returns = np.where(has_return, batch.returns, 0)
        count = reduce_windows(np.add, has_return)
        mean = reduce_windows(np.add, returns) / np.maximum(count, 1)
        # Sum squared deviations from each window's own mean, so rounding error from an earlier spike can't carry over.
        sum_squares = np.zeros(len(time))
        for lag in range((ends - starts).max()):
            in_window = has_return[: len(time) - lag] & (ends - starts > lag)[lag:]
            sum_squares[lag:] += (
                in_window * (returns[: len(time) - lag] - mean[lag:]) ** 2
            )
        return {
            **batch.keys,
            "quotes": (ends - starts).astype(np.int32),
            "mean_rate": reduce_windows(np.add, rates) / (ends - starts),
            "low_rate": reduce_windows(np.minimum, rates),
            "high_rate": reduce_windows(np.maximum, rates),
            "volatility": pa.array(
                np.sqrt(sum_squares / np.maximum(count - 1, 1)), mask=count < 2
            ),
        }

    metrics_ddl = "quotes int, mean_rate double, low_rate double, high_rate double, volatility double"
    series = compute_log_returns(quotes).select(*QUOTE_KEY, "unit_rate", "log_return")
    return map_series(
        series,
        compute_batch_statistics,
        f"rate_date date, char_code string, {metrics_ddl}",
    )


def compute_ewma_volatility(
    returns: DataFrame, decay: float = 0.94, shock_sigmas: float = 4, warm_up: int = 20
) -> DataFrame:
    """Compute the exponentially weighted volatility after each return and flag shocks.

    After the first `warm_up` returns, a shock is an absolute return above `shock_sigmas` times the previous volatility.
    """

    def compute_batch_ewma(batch: SeriesBatch) -> dict:
        squared_returns = pd.Series(batch.returns**2).groupby(batch.series, sort=False)
        volatility = np.sqrt(
            squared_returns.ewm(alpha=1 - decay, adjust=False).mean().to_numpy()
        )
        is_shock = (batch.steps >= max(warm_up, 1)) & (
            np.abs(batch.returns) > shock_sigmas * np.roll(volatility, 1)
        )
        return {**batch.keys, "volatility": volatility, "is_shock": is_shock}

    return map_series(
        returns,
        compute_batch_ewma,
        "rate_date date, char_code string, volatility double, is_shock boolean",
    )


def compute_alert_bands(quotes: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each currency's normal range of returns by sigma clipping until no outliers remain."""

    def sigma_clip(batch: SeriesBatch) -> dict:
        is_inlier = np.ones(len(batch.returns), dtype=bool)
        iterations = np.zeros(len(batch.codes), dtype=np.int32)
        while True:
            inlier_count = batch.total(is_inlier)
            mean = batch.total(batch.returns * is_inlier) / inlier_count
            deviation = np.abs(batch.returns - mean[batch.series]) * is_inlier
            threshold = sigmas * np.sqrt(
                batch.total(deviation**2) / np.maximum(inlier_count - 1, 1)
            )
            is_outlier = deviation > threshold[batch.series]
            if not is_outlier.any():
                break
            iterations += batch.total(is_outlier) > 0
            is_inlier &= ~is_outlier
        return {
            "char_code": batch.codes,
            "rounds": iterations,
            "kept": inlier_count.astype(np.int64),
            "dropped": batch.lengths - inlier_count.astype(np.int64),
            "lower_bound": mean - threshold,
            "upper_bound": mean + threshold,
        }

    # Exclude repeated quotes, such as on weekends, because their zero returns would narrow the band.
    nonzero_returns = (
        compute_log_returns(quotes)
        .where("log_return <> 0")
        .select("char_code", "rate_date", "log_return")
    )
    schema = "char_code string, rounds int, kept bigint, dropped bigint, lower_bound double, upper_bound double"
    return map_series(nonzero_returns, sigma_clip, schema).where(
        col("kept") + col("dropped") >= MIN_OBSERVATIONS
    )


def compute_max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each currency's unit rate, with its peak, trough and recovery dates.

    Rates and drawdowns are compared exactly, with ties broken by earliest date. A floating-point pass selects the few
    trough candidates, and the exact ratio to the peak is computed by long division only for those.
    """
    level, rate_date, peak, trough = (
        col(name) for name in ("level", "rate_date", "peak", "trough")
    )
    by_currency = Window.partitionBy("char_code")
    rates = (
        filter_valid_quotes(quotes)
        .select(*QUOTE_KEY, "value", "nominal")
        .repartition("char_code")
    )
    peak_candidate = struct(
        level,
        (-unix_date(rate_date)).alias("earliness"),
        "rate_date",
        "value",
        "nominal",
    )
    peaks = rates.withColumn("level", unit_rate_sort_key(col("value"), col("nominal")))
    peaks = peaks.withColumn("peak", F.max(peak_candidate).over(cumulative_window()))
    # `numerator` / `denominator` is the exact ratio of a quote's unit rate to its running peak.
    numerator = to_millionths(col("value")).cast("decimal(18,0)") * peak["nominal"]
    denominator = to_millionths(peak["value"]).cast("decimal(18,0)") * col("nominal")
    ratio = unit_rate(col("value"), col("nominal")) / unit_rate(
        peak["value"], peak["nominal"]
    )
    is_trough_candidate = (level < peak["level"]) & (
        ratio <= col("lowest") * (1 + _FLOAT_TOLERANCE)
    )
    drawdown = (
        (denominator - numerator).cast("double") / denominator.cast("double")
    ).alias("drawdown")
    trough_candidate = when(
        is_trough_candidate,
        struct(fraction_sort_key(numerator, denominator), rate_date, drawdown, peak),
    )
    troughs = peaks.withColumn("lowest", F.min(ratio).over(by_currency)).withColumn(
        "trough", F.min(trough_candidate).over(by_currency)
    )
    has_recovered = (rate_date > trough["rate_date"]) & (
        level >= trough["peak"]["level"]
    )
    return troughs.groupBy("char_code").agg(
        coalesce(first(trough["drawdown"]), lit(0.0)).alias("drawdown"),
        first(trough["peak"]["rate_date"]).alias("peak_date"),
        first(trough["rate_date"]).alias("trough_date"),
        F.min(when(has_recovered, rate_date)).alias("recovery_date"),
    )


def compute_historical_risk(
    quotes: DataFrame, window_size: int = 250, tail_divisor: int = 20
) -> DataFrame:
    """Compute value at risk (VaR) and expected shortfall from the previous `window_size` returns, plus the actual loss.

    VaR is the smallest loss among the worst 1 / `tail_divisor` of those returns, and expected shortfall is their mean
    loss. Repeated quotes and bad ticks are excluded, and a currency's first `MIN_OBSERVATIONS` returns produce no rows.
    """
    max_tail_size = -(-window_size // tail_divisor)

    def backtest(batch: SeriesBatch) -> dict:
        # Left-pad each series with infinities to fill windows that extend before its start.
        offsets = np.arange(len(batch.returns)) + window_size * batch.series
        padded = np.full(offsets[-1] + window_size + 1, np.inf)
        padded[offsets + window_size] = batch.returns
        windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)
        chunks = np.array_split(offsets, len(offsets) // _WINDOWS_PER_CHUNK + 1)
        tail_chunks = (
            np.partition(windows[chunk], max_tail_size - 1)[:, :max_tail_size]
            for chunk in chunks
        )
        tail_returns = np.vstack([np.sort(returns) for returns in tail_chunks])
        observations = np.minimum(batch.steps, window_size).astype(np.int32)
        row_indices = np.arange(len(offsets))
        tail_sizes = np.maximum(-(-observations // tail_divisor), 1)
        return {
            **batch.keys,
            "observations": observations,
            "value_at_risk": -tail_returns[row_indices, tail_sizes - 1],
            "expected_shortfall": -np.cumsum(tail_returns, axis=1)[
                row_indices, tail_sizes - 1
            ]
            / tail_sizes,
            "loss": -batch.returns,
        }

    level = unit_rate_sort_key(col("value"), col("nominal"))
    returns = compute_log_returns(quotes).withColumn(
        "has_moved", level != F.lag(level).over(currency_date_window())
    )
    valid_returns = returns.where(
        col("has_moved") & (F.abs("log_return") <= BAD_TICK_THRESHOLD)
    ).select(*QUOTE_KEY, "log_return")
    metrics_ddl = (
        "observations int, value_at_risk double, expected_shortfall double, loss double"
    )
    results = map_series(
        valid_returns, backtest, f"rate_date date, char_code string, {metrics_ddl}"
    )
    is_breach = col("loss") - col("value_at_risk") > _FLOAT_TOLERANCE
    return results.where(col("observations") >= MIN_OBSERVATIONS).withColumn(
        "breach", is_breach
    )


def rolling_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day moving average, range and volatility for every valid staged quote."""
    return compute_rolling_statistics(read_table(spark, data_dir, STAGE_RATES))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponentially weighted volatility of staged quotes, with a volatility-adjusted shock flag."""
    return compute_ewma_volatility(
        compute_clean_returns(read_table(spark, data_dir, STAGE_RATES))
    )


def clipped_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sigma-clipped alert band for each currency in the stage table."""
    return compute_alert_bands(read_table(spark, data_dir, STAGE_RATES))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum drawdown and recovery date for each currency in the stage table."""
    return compute_max_drawdowns(read_table(spark, data_dir, STAGE_RATES))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 95% value at risk of each currency in the stage table, flagging the returns that breach it."""
    return compute_historical_risk(read_table(spark, data_dir, STAGE_RATES))
