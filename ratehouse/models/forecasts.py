"""Forecasts and backtests of each currency's next quote, based on calendar features and its own history.

Both models are pooled over all currencies and fitted on sums or counts, so training takes one pass over the returns.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    expr,
    lag,
    last,
    lit,
    ln,
    log2,
    rint,
    try_divide,
    weekday,
    when,
)

from ratehouse.operators.series import currency_date_window, compute_clean_returns
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.settings import LARGE_MOVE
from ratehouse.sources.datasets import read_table
from ratehouse.sources.scratch import materialize

HOLDOUT_DAYS = 60

# Ridge penalty, expressed as a number of pseudo-observations in which lagged moves have no predictive power.
_PRIOR_OBSERVATIONS = 200

# Prior move size, assumed for a currency until it has a history.
_TYPICAL_MOVE = 0.008

_RECENT_RETURNS = 14
_LEVEL_FEATURES = ("wait_level", "usual_level", "recent_level")

# Round coefficients so that reruns are reproducible regardless of floating-point summation order across tasks.
_DECIMAL_PLACES = 8


def get_holdout_start(quotes: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the start of the holdout period of `days` calendar days ending on the latest quote date."""
    latest_date = quotes.agg(F.max("rate_date")).first()[0] or date.max
    return latest_date - timedelta(days=days - 1)


def with_lagged_moves(returns: DataFrame) -> DataFrame:
    """Add `weekday` and the previous two non-zero returns. Repeated quotes, such as on weekends, are skipped."""
    preceding_window = currency_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def get_value_at_last_move(column: str) -> Column:
        value_if_moved = when(col("log_return") != 0, col(column))
        return coalesce(
            last(value_if_moved, ignorenulls=True).over(preceding_window), lit(0.0)
        )

    lagged = returns.withColumn(
        "move_1", get_value_at_last_move("log_return")
    ).withColumn("move_2", get_value_at_last_move("move_1"))
    return lagged.withColumn("weekday", weekday("rate_date"))


def fit_momentum(train_df: DataFrame) -> DataFrame:
    """Fit a per-weekday ridge regression of returns on two lagged moves, returning (weekday, slope_1, slope_2)."""
    x1 = col("move_1")
    x2 = col("move_2")
    y = col("log_return")
    penalty = avg(x1 * x1) * _PRIOR_OBSERVATIONS
    s11 = F.sum(x1 * x1) + penalty
    s22 = F.sum(x2 * x2) + penalty
    s12 = F.sum(x1 * x2)
    t1, t2 = F.sum(x1 * y), F.sum(x2 * y)
    numerators = {"slope_1": t1 * s22 - t2 * s12, "slope_2": t2 * s11 - t1 * s12}
    return train_df.groupBy("weekday").agg(
        *[
            F.round(
                try_divide(numerator, s11 * s22 - s12 * s12), _DECIMAL_PLACES
            ).alias(name)
            for name, numerator in numerators.items()
        ]
    )


def backtest_momentum(returns: DataFrame, start: date) -> DataFrame:
    """Train on returns before `start` and return the `actual` and `forecast` values from `start` onward."""
    features = with_lagged_moves(returns)
    is_holdout = col("rate_date") >= lit(start)
    slopes = fit_momentum(features.filter(~is_holdout))
    forecast = coalesce(expr("slope_1 * move_1 + slope_2 * move_2"), lit(0.0))
    # Broadcast the model, which has only one row per weekday.
    scored = features.filter(is_holdout).join(broadcast(slopes), "weekday", "left")
    return scored.select(
        *QUOTE_KEY, col("log_return").alias("actual"), forecast.alias("forecast")
    )


def with_large_move_features(returns: DataFrame) -> DataFrame:
    """Add the `is_large` label and binned features without lookahead: weekday, date gap, usual and recent move size."""
    preceding_window = currency_date_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_days = coalesce(
        datediff("rate_date", lag("rate_date").over(currency_date_window())), lit(1)
    )
    running_totals = returns.withColumns(
        {
            "is_large": F.abs("log_return") >= float(LARGE_MOVE),
            "weekday": weekday("rate_date"),
            "wait_level": ceil(log2(gap_days)),
            "distance": coalesce(
                F.sum(F.abs("log_return")).over(preceding_window), lit(0.0)
            ),
            "moves": count_if(col("log_return") != 0).over(preceding_window),
        }
    )

    def get_rolling_sum(cumulative_column: str) -> Column:
        return col(cumulative_column) - lag(cumulative_column, _RECENT_RETURNS, 0).over(
            currency_date_window()
        )

    def bin_move_size(abs_return_sum: Column, move_count: Column) -> Column:
        return rint(ln((abs_return_sum / _TYPICAL_MOVE + 1) / (move_count + 1)) * 8) / 8

    level_features = {
        "usual_level": bin_move_size(col("distance"), col("moves")),
        "recent_level": bin_move_size(
            get_rolling_sum("distance"), get_rolling_sum("moves")
        ),
    }
    return running_totals.withColumns(level_features).select(
        *QUOTE_KEY, "is_large", "weekday", *_LEVEL_FEATURES
    )


def fit_large_move_classifier(counts: DataFrame) -> Column:
    """Fit a ridge logistic regression for `is_large` and return the predicted probability as a column expression.

    `counts` holds the `count` of each combination of label and features. The features are binned, so there are only
    a few thousand combinations regardless of the number of quotes, and Newton's method runs quickly on the driver.
    """
    inputs = [
        lit(1.0),
        *[(col("weekday") == day).cast("double") for day in range(7)],
        *map(col, _LEVEL_FEATURES),
    ]
    data = np.array(
        counts.select("count", "is_large", *inputs).collect(), dtype=float
    ).reshape(-1, len(inputs) + 2)
    weights = data[:, 0]
    labels = data[:, 1]
    features = data[:, 2:]
    coefficients = np.zeros(len(inputs))
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + np.eye(len(inputs))
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - probabilities)) - coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-11:
            break
    terms = [
        float(coefficient) * column
        for coefficient, column in zip(coefficients.round(_DECIMAL_PLACES), inputs)
    ]
    return 1 / (1 + exp(-sum(terms)))


def backtest_warnings(returns: DataFrame, start: date) -> DataFrame:
    """Train on returns before `start` and return `is_large` and its predicted `probability` from `start` onward."""
    # One pass builds both sets: training rows get null keys and aggregate into counts; holdout rows stay separate.
    holdout_keys = {
        name: when(col("rate_date") >= lit(start), col(name)) for name in QUOTE_KEY
    }
    features = with_large_move_features(returns).withColumns(holdout_keys)
    counts = materialize(features.groupBy(*features.columns).count())
    probability = fit_large_move_classifier(counts.filter(col("rate_date").isNull()))
    return counts.filter(col("rate_date").isNotNull()).select(
        *QUOTE_KEY, "is_large", probability.alias("probability")
    )


def forecast_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the next-move forecast on the last 60 days of the stage table."""
    stage = read_table(spark, data_dir, STAGE_RATES)
    return backtest_momentum(compute_clean_returns(stage), get_holdout_start(stage))


def predict_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier for large moves (about 2% or more) on the last 60 days of the stage table."""
    stage = read_table(spark, data_dir, STAGE_RATES)
    return backtest_warnings(compute_clean_returns(stage), get_holdout_start(stage))
