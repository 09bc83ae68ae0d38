"""Calm and turbulent volatility regimes from a two-state hidden Markov model fitted per currency.

The series in a batch are the columns of one matrix, so each Baum-Welch step is vectorised over hundreds of
currencies. A repeated quote carries no information about volatility and is treated as a missing observation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, ln, when

from ratehouse.operators.series import (
    BAD_TICK_THRESHOLD,
    compute_clean_returns,
    compute_log_returns,
)
from ratehouse.operators.series_batches import SeriesBatch, map_series
from ratehouse.schemas import QUOTE_KEY, STAGE_RATES
from ratehouse.sources.datasets import read_table

# The prior initialises and regularises each fit with two pseudo-episodes per regime: calm lasts 60 days at half the
# currency's variance, and turbulence 20 days at twice that variance. The prior dominates for short series.
_PRIOR_SPELLS = 2
_PRIOR_DAYS = np.array([[60], [20]])
_PRIOR_SCALES = np.array([[0.5], [2.0]])

# Fallback variance when no currency has a non-zero return, equivalent to 1% daily volatility.
_DEFAULT_VARIANCE = 1e-4
_MAX_ITERATIONS = 100_000
_METRIC_COLUMNS = (
    "turbulent_probability",
    "forward_probability",
    "calm_volatility",
    "turbulent_volatility",
    "expected_volatility",
)


def label_regimes(
    quotes: DataFrame, tolerance: float = 1e-5, num_sigmas: float = 3
) -> DataFrame:
    """Label every valid quote `calm` or `turbulent`. First quotes and bad ticks have a null `log_return`.

    The label and `turbulent_probability` are smoothed estimates that also use future data. For alerts, use
    `forward_probability`, which given the fitted model uses only data up to the current day, and `is_unusual`, which
    flags returns beyond `num_sigmas` times the `expected_volatility` predicted from earlier days. Each currency is
    fitted until no parameter's relative change exceeds `tolerance`.
    """
    market_variance = _typical_variance(compute_clean_returns(quotes))

    def score_batch(batch: SeriesBatch) -> dict:
        sq_returns = np.zeros((batch.lengths.max(), len(batch.lengths)))
        sq_returns[batch.steps, batch.series] = np.nan_to_num(batch.returns) ** 2
        params = _fit_hmm(sq_returns, batch.lengths, market_variance, tolerance)
        predicted, filtered, smoothed, _ = _forward_backward(sq_returns, params)
        calm_var, turbulent_var = params[:2]
        volatilities = np.sqrt(
            np.broadcast_arrays(
                calm_var,
                turbulent_var,
                calm_var + predicted * (turbulent_var - calm_var),
            )
        )
        metrics = (smoothed.clip(0, 1), filtered, *volatilities)
        columns = {
            name: values[batch.steps, batch.series]
            for name, values in zip(_METRIC_COLUMNS, metrics)
        }
        return {**batch.keys, "log_return": batch.rows["log_return"], **columns}

    log_return = when(
        F.abs("log_return") <= BAD_TICK_THRESHOLD, col("log_return")
    ).alias("log_return")
    numeric_fields = ", ".join(
        f"{name} double" for name in ("log_return", *_METRIC_COLUMNS)
    )
    series = compute_log_returns(quotes).select(*QUOTE_KEY, log_return)
    return map_series(
        series, score_batch, f"rate_date date, char_code string, {numeric_fields}"
    ).select(
        *QUOTE_KEY,
        when(col("turbulent_probability") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime"),
        "log_return",
        *_METRIC_COLUMNS,
        coalesce(
            F.abs("log_return") > num_sigmas * col("expected_volatility"), lit(False)
        ).alias("is_unusual"),
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the daily volatility regime of each currency in the stage table, for regime-aware alerts."""
    return label_regimes(read_table(spark, data_dir, STAGE_RATES))


def _typical_variance(returns: DataFrame) -> float:
    """Return the geometric mean across currencies of the mean squared non-zero return."""
    variances = (
        returns.filter("log_return <> 0")
        .groupBy("char_code")
        .agg(avg(col("log_return") ** 2).alias("variance"))
    )
    return (
        variances.agg(exp(F.round(avg(ln("variance")), 6))).first()[0]
        or _DEFAULT_VARIANCE
    )


def _fit_hmm(
    sq_returns: np.ndarray,
    lengths: np.ndarray,
    market_variance: float,
    tolerance: float,
) -> np.ndarray:
    """Fit an HMM to each series in a day-by-series matrix of squared returns, returning one parameter column each.

    The rows are the calm and turbulent variances, then the daily probabilities of leaving each of those regimes.
    """
    move_counts = (sq_returns > 0).sum(axis=0)
    # One pseudo-observation at the market variance gives even a constant series a non-zero variance.
    series_variance = np.where(
        move_counts > 0,
        sq_returns.sum(axis=0) / np.maximum(move_counts, 1),
        market_variance,
    )
    prior = (
        _PRIOR_SCALES
        * series_variance
        * (market_variance / series_variance) ** (1 / (move_counts + 1))
    )
    params = np.vstack([prior, np.ones_like(prior) / _PRIOR_DAYS])
    unconverged = np.arange(len(lengths))
    for _ in range(_MAX_ITERATIONS):
        old_params = params[:, unconverged]
        new_params = _baum_welch_step(
            sq_returns[: lengths[unconverged].max(), unconverged],
            lengths[unconverged],
            old_params,
            prior[:, unconverged],
        )
        params[:, unconverged] = new_params
        unconverged = unconverged[
            np.abs(np.log(new_params / old_params)).max(axis=0) > tolerance
        ]
        if not len(unconverged):
            return np.where(params[0] > params[1], params[[1, 0, 3, 2]], params)
    raise RuntimeError(f"the regimes didn't settle in {_MAX_ITERATIONS} iterations")


def _baum_welch_step(
    sq_returns: np.ndarray, lengths: np.ndarray, params: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run one Baum-Welch iteration and return the updated parameters."""
    *_, smoothed, joint_turbulent = _forward_backward(sq_returns, params)
    posteriors = np.stack([1 - smoothed, smoothed])
    transitions = np.stack(
        [smoothed[1:] - joint_turbulent, smoothed[:-1] - joint_turbulent]
    )
    has_next = np.arange(1, len(sq_returns))[:, None] < lengths
    move_counts = (posteriors * (sq_returns > 0)).sum(axis=1)
    day_counts = (posteriors[:, :-1] * has_next).sum(axis=1)
    variances = ((posteriors * sq_returns).sum(axis=1) + _PRIOR_SPELLS * prior) / (
        move_counts + _PRIOR_SPELLS
    )
    exit_probs = ((transitions * has_next).sum(axis=1) + _PRIOR_SPELLS) / (
        day_counts + _PRIOR_SPELLS * _PRIOR_DAYS
    )
    return np.vstack([variances, exit_probs])


def _forward_backward(
    sq_returns: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each day's predicted, filtered, smoothed and joint (with the next day) probabilities of turbulence."""
    calm_var, turbulent_var, p_to_turbulent, p_to_calm = params
    log_ratios = (
        (sq_returns > 0)
        * (
            np.log(calm_var / turbulent_var)
            + sq_returns * (1 / calm_var - 1 / turbulent_var)
        )
        / 2
    )
    likelihood_ratios = np.exp(np.clip(log_ratios, -50, 50))
    predicted = np.empty_like(likelihood_ratios)
    filtered = np.empty_like(likelihood_ratios)
    prior = p_to_turbulent / (p_to_turbulent + p_to_calm)
    persistence = 1 - p_to_calm - p_to_turbulent
    for day, ratio in enumerate(likelihood_ratios):
        predicted[day], weight = prior, prior * ratio
        filtered[day] = posterior = weight / (weight + 1 - prior)
        prior = p_to_turbulent + posterior * persistence

    # Probability that a day was turbulent, given the observations up to that day and the next day's regime.
    given_next_turbulent = filtered[:-1] * (1 - p_to_calm) / predicted[1:]
    given_next_calm = filtered[:-1] * p_to_calm / (1 - predicted[1:])
    smoothed = filtered.copy()
    gain = given_next_turbulent - given_next_calm
    for day in reversed(range(len(likelihood_ratios) - 1)):
        smoothed[day] = given_next_calm[day] + gain[day] * smoothed[day + 1]
    return predicted, filtered, smoothed, given_next_turbulent * smoothed[1:]
