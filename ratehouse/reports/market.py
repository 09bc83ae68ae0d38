"""Market reports: an all-currency index, and correlations and regressions against the watchlist currencies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    sqrt,
    trunc,
    var_pop,
    when,
)

from ratehouse.operators.series import MIN_OBSERVATIONS, compute_clean_returns
from ratehouse.schemas import STAGE_RATES
from ratehouse.settings import WATCHLIST
from ratehouse.sources.datasets import read_table

# Base returns are treated as collinear when the determinant of their cosine similarity matrix is this close to zero.
_SINGULARITY_TOLERANCE = 1e-13


def compute_chained_index(returns: DataFrame, start_level: float = 100) -> DataFrame:
    """Compute an equal-weighted index, chained from daily mean returns so that constituent changes don't move it."""
    daily = returns.groupBy("rate_date").agg(
        count("*").alias("currencies"), avg("log_return").alias("mean")
    )
    # The unpartitioned window is safe because there is only one row per day.
    cum_return = F.sum("mean").over(Window.orderBy("rate_date"))
    return daily.select(
        "rate_date",
        "currencies",
        exp("mean").alias("day_factor"),
        (start_level * exp(cum_return)).alias("index_level"),
    )


def compute_quarterly_correlations(
    quotes: DataFrame, base_codes: Sequence[str] = WATCHLIST, min_pairs: int = 20
) -> DataFrame:
    """Compute the correlation and beta of each currency's returns against each base currency, per calendar quarter."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    base_returns = _base_returns(quotes, base_codes).toDF(
        "base_code", "rate_date", "base_return"
    )
    pairs = (
        compute_clean_returns(quotes)
        .join(broadcast(base_returns), "rate_date")
        .filter("char_code <> base_code")
    )
    covariance = covar_pop("log_return", "base_return")
    base_variance = var_pop("base_return")
    correlation = covariance / sqrt(base_variance * var_pop("log_return"))
    quarterly = pairs.groupBy(
        "char_code", "base_code", trunc("rate_date", "quarter").alias("quarter_start")
    ).agg(
        count("*").cast("int").alias("pairs"),
        when(
            has_variance("log_return") & has_variance("base_return"), correlation
        ).alias("correlation"),
        when(has_variance("base_return"), covariance / base_variance).alias("beta"),
    )
    return quarterly.filter(col("pairs") >= min_pairs)


def fit_basket_weights(
    quotes: DataFrame, base_codes: tuple[str, str, str] = WATCHLIST
) -> DataFrame:
    """Fit least-squares weights by regressing each non-base currency's returns on the three base currencies' returns.

    The normal equations are built from window sums per currency and solved by Cramer's rule. RMSE is computed from
    the actual residuals, so it stays accurate for a tight peg. All steps reuse the shuffle that computes the returns.
    """
    x = [col(f"x{i}") for i in range(3)]
    y = col("log_return")
    regressors = (
        _base_returns(quotes, base_codes)
        .groupBy("rate_date")
        .agg(
            *[
                F.max(when(col("char_code") == base, y)).alias(f"x{i}")
                for i, base in enumerate(base_codes)
            ]
        )
    )
    non_base_returns = compute_clean_returns(
        quotes.filter(~col("char_code").isin(list(base_codes)))
    )
    observations = non_base_returns.join(broadcast(regressors.dropna()), "rate_date")

    window = Window.partitionBy("char_code")
    sums = {
        f"s{i}{j}": F.sum(x[i] * x[j]).over(window)
        for i, j in combinations_with_replacement(range(3), 2)
    }
    sums |= {f"t{i}": F.sum(x[i] * y).over(window) for i in range(3)}
    gram = [[col(f"s{min(i, j)}{max(i, j)}") for j in range(3)] for i in range(3)]
    rhs = [col(f"t{i}") for i in range(3)]
    is_full_rank = (
        _determinant(gram)
        > _SINGULARITY_TOLERANCE * gram[0][0] * gram[1][1] * gram[2][2]
    )
    weights = {
        f"w_{base.lower()}": when(
            is_full_rank,
            _determinant([*gram[:i], rhs, *gram[i + 1 :]]) / _determinant(gram),
        )
        for i, base in enumerate(base_codes)
    }
    residual = y - sum(col(name) * x[i] for i, name in enumerate(weights))
    fits = (
        observations.withColumns(sums)
        .withColumns(weights)
        .groupBy("char_code")
        .agg(
            count("*").cast("int").alias("days"),
            *[F.max(name).alias(name) for name in weights],
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )
    return fits.filter(col("days") >= MIN_OBSERVATIONS)


def rouble_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an index of the rouble prices of all stage currencies. The index rises as the rouble weakens."""
    return compute_chained_index(
        compute_clean_returns(read_table(spark, data_dir, STAGE_RATES))
    )


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarterly correlation and beta of each stage currency against each watchlist currency."""
    return compute_quarterly_correlations(read_table(spark, data_dir, STAGE_RATES))


def basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watchlist basket weights that best fit the returns of each non-watchlist stage currency."""
    return fit_basket_weights(read_table(spark, data_dir, STAGE_RATES))


def _base_returns(quotes: DataFrame, base_codes: Sequence[str]) -> DataFrame:
    """Compute base currency returns. With at most one row per currency and day, the result is safe to broadcast."""
    return compute_clean_returns(quotes.filter(col("char_code").isin(list(base_codes))))


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
