"""Validate iterative, approximate and ML results against brute-force references, error bounds or holdout data."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ratehouse.models import comovement, factor, forecasts, regimes, risk_classes
from ratehouse.operators.series import compute_clean_returns
from ratehouse.quality import alert_log, traffic
from ratehouse.reports import market, risk
from ratehouse.schemas import STAGE_RATES, TOPIC_RECORDS
from ratehouse.settings import WATCHLIST
from ratehouse.sources.datasets import read_table
from ratehouse.sql_text import load_sql
from tests import by_hand
from tests.support import (
    EPOCH,
    assert_same_rows,
    day,
    make_df,
    read_input_rows,
    quote,
    collect_rows,
    run_duckdb_query,
    collect_values,
)


def read_unit_rates(data_dir: str) -> dict[str, list[tuple[date, Fraction]]]:
    series = defaultdict(list)
    for row in read_input_rows(data_dir, STAGE_RATES):
        if row["value"] > 0 and row["nominal"] > 0:
            series[row["char_code"]].append(
                (row["rate_date"], Fraction(row["value"]) / row["nominal"])
            )
    return {code: sorted(series[code]) for code in sorted(series)}


def expected_returns(data_dir: str, limit: float = 0.5) -> dict[str, dict[date, float]]:
    returns_by_code = {}
    for code, rates in read_unit_rates(data_dir).items():
        returns = {
            rate_date: math.log(rate / prev_rate)
            for (_, prev_rate), (rate_date, rate) in zip(rates, rates[1:])
        }
        returns_by_code[code] = {
            rate_date: value
            for rate_date, value in returns.items()
            if abs(value) <= limit
        }
    return returns_by_code


def expected_vectors(data_dir: str) -> tuple[list[str], np.ndarray]:
    series = {
        code: returns
        for code, returns in expected_returns(data_dir).items()
        if len(returns) >= 30 and any(returns.values())
    }
    return list(series), pd.DataFrame(series).fillna(0).to_numpy().T


def expected_similar_pairs(data_dir: str) -> list[dict]:
    codes, matrix = expected_vectors(data_dir)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    return [
        {"code_a": codes[i], "code_b": codes[j], "similarity": float(cosines[i, j])}
        for i, j in np.argwhere(cosines >= 0.9)
    ]


def assert_is_quantile(actual: object, values: list, fraction: float) -> None:
    ordered = sorted(values)
    rank_error = 0.002 * len(values) + 1
    assert actual in ordered
    assert (
        bisect_left(ordered, actual) + 1 - rank_error
        <= fraction * len(values)
        <= bisect_right(ordered, actual) + rank_error
    )


def test_max_drawdown_matches_exact_arithmetic(spark, data_dir):
    expected = []
    for code, rates in read_unit_rates(data_dir).items():
        drawdowns, (peak_date, peak) = [], rates[0]
        for rate_date, rate in rates:
            if rate > peak:
                peak_date, peak = rate_date, rate
            drawdowns.append((rate / peak, rate_date, peak_date, peak))
        trough_ratio, trough_date, peak_date, peak = min(drawdowns)
        recovery_date = next(
            (
                rate_date
                for rate_date, rate in rates
                if rate_date > trough_date and rate >= peak
            ),
            None,
        )
        dates = {
            "peak_date": peak_date,
            "trough_date": trough_date,
            "recovery_date": recovery_date,
        }
        dates = dates if trough_ratio < 1 else dict.fromkeys(dates)
        expected.append(
            {"char_code": code, "drawdown": float(1 - trough_ratio), **dates}
        )
    assert_same_rows(risk.max_drawdown(spark, data_dir), expected)


def test_drawdowns_are_compared_exactly_beyond_double_precision(spark):
    # The second drawdown is from a peak higher by one millionth, to the same trough.
    values = [
        "999999999999.999998",
        "500000000000",
        "999999999999.999999",
        "500000000000",
        "999999999999.999998",
    ]
    rows = [
        quote("BIG", offset, value, nominal=2**31 - 1)
        for offset, value in enumerate(values)
    ]
    drawdowns_df = risk.compute_max_drawdowns(make_df(spark, STAGE_RATES, rows))
    assert collect_values(
        drawdowns_df, "peak_date", "trough_date", "recovery_date"
    ) == [(day(2), day(3), None)]


def test_value_at_risk_matches_worked_example(spark):
    # Forty returns, of which the two worst are drops to 80 and to 90, then an unchanged quote and a drop to 85.
    values = [100, 80, 100, 90, *[100, 101] * 18, 100, 100, 85]
    risk_df = risk.compute_historical_risk(
        make_df(
            spark,
            STAGE_RATES,
            [quote("USD", n, value) for n, value in enumerate(values)],
        )
    )
    *_, last = rows = collect_values(risk_df.drop("char_code"), "*")
    assert len(rows) == 11 and last[:2] == (day(42), 40)
    assert last[2:] == pytest.approx(
        (-math.log(0.9), -math.log(0.8 * 0.9) / 2, -math.log(0.85), True)
    )


def test_alert_bands_match_reference_sigma_clipping(spark, data_dir):
    expected = []
    for code, series in expected_returns(data_dir, limit=math.inf).items():
        retained = returns = [value for value in series.values() if value]
        for iteration in range(len(returns) if len(returns) >= 30 else 0):
            mean, half_width = statistics.fmean(retained), 3 * statistics.stdev(
                retained
            )
            inliers = [value for value in retained if abs(value - mean) <= half_width]
            if inliers == retained:
                counts = {
                    "rounds": iteration,
                    "kept": len(retained),
                    "dropped": len(returns) - len(retained),
                }
                expected.append(
                    {
                        "char_code": code,
                        **counts,
                        "lower_bound": mean - half_width,
                        "upper_bound": mean + half_width,
                    }
                )
                break
            retained = inliers
    assert_same_rows(risk.clipped_alert_bands(spark, data_dir), expected)


def test_basket_weights_match_least_squares(spark, data_dir):
    returns_pdf = pd.DataFrame(expected_returns(data_dir))
    expected = []
    for code in returns_pdf.columns.difference(WATCHLIST):
        samples = returns_pdf[[*WATCHLIST, code]].dropna().to_numpy()
        if len(samples) >= 30:
            weights, (rss,), *_ = np.linalg.lstsq(samples[:, :3], samples[:, 3])
            fit = dict(
                zip(("w_usd", "w_eur", "w_cny"), weights.tolist()),
                rmse=math.sqrt(rss / len(samples)),
            )
            expected.append({"char_code": code, "days": len(samples), **fit})
    assert_same_rows(market.basket_weights(spark, data_dir), expected)


def test_basket_weights_are_null_for_collinear_base_currencies(spark, awkward_dir):
    rows = [
        row
        for row in read_input_rows(awkward_dir, STAGE_RATES)
        if row["char_code"] in ("USD", "EUR", "usd")
    ]
    rows += [
        row | {"char_code": "CNY", "nominal": 7}
        for row in rows
        if row["char_code"] == "USD"
    ]
    weights_df = market.fit_basket_weights(make_df(spark, STAGE_RATES, rows))
    assert collect_values(
        weights_df, "char_code", "w_usd", "w_eur", "w_cny", "rmse"
    ) == [("usd", None, None, None, None)]


def expected_factor_exposures(data_dir: str) -> list[dict]:
    codes, matrix = expected_vectors(data_dir)
    if not codes:
        return []
    exposures = matrix @ np.linalg.svd(matrix).Vh[0]
    exposures *= np.sign(exposures.sum())
    return [
        {
            "char_code": code,
            "exposure": float(exposure),
            "explained_share": float(exposure**2 / (row @ row)),
        }
        for code, exposure, row in zip(codes, exposures, matrix)
    ]


def test_market_factor_matches_leading_singular_vector(spark, data_dir):
    assert_same_rows(
        factor.market_factor(spark, data_dir), expected_factor_exposures(data_dir)
    )


def test_market_factor_is_unchanged_when_dates_span_multiple_blocks(spark, sample_dir):
    exposures_df = factor.compute_factor_exposures(
        read_table(spark, sample_dir, STAGE_RATES), block_width=30
    )
    assert_same_rows(exposures_df, expected_factor_exposures(sample_dir))


def test_comoving_pairs_match_brute_force(spark, data_dir):
    assert_same_rows(
        comovement.approx_comoving_pairs(spark, data_dir),
        expected_similar_pairs(data_dir),
    )


def test_blocs_are_connected_components_of_similar_pairs(spark, data_dir):
    blocs = {code: {code} for code in expected_vectors(data_dir)[0]}
    for pair in expected_similar_pairs(data_dir):
        merged = blocs[pair["code_a"]] | blocs[pair["code_b"]]
        blocs |= dict.fromkeys(merged, merged)
    expected = [
        {"char_code": code, "bloc": min(bloc), "bloc_size": len(bloc)}
        for code, bloc in blocs.items()
    ]
    assert_same_rows(comovement.currency_blocs(spark, data_dir), expected)


def test_risk_clusters_are_compact_converged_and_ordered_by_volatility(spark, data_dir):
    rows = collect_rows(risk_classes.cluster_currencies(spark, data_dir))
    labels = np.array([row.pop("cluster") for row in rows])
    series = {
        code: list(values.values())
        for code, values in expected_returns(data_dir).items()
        if len(values) >= 30
    }
    profiles = [
        {
            "char_code": code,
            "drift": statistics.fmean(values),
            "volatility": statistics.stdev(values),
        }
        | {"large_share": statistics.fmean(abs(value) >= 0.02 for value in values)}
        for code, values in series.items()
    ]
    assert_same_rows(rows, profiles)
    if rows:
        features = np.array(
            [[row[name] for name in risk_classes.RISK_FEATURES] for row in rows]
        )
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == {1, 2, 3, 4, 5}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(1, 6)]
        )
        assert (np.diff(centroids[:, 1]) >= 0).all()
        assert (
            np.square(points - centroids[labels - 1]).sum()
            <= np.square(points).sum() / 2
        )
        assert (
            np.mean(
                np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) + 1
                == labels
            )
            >= 0.99
        )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    profiles_df = spark.createDataFrame(
        [(0.0, volatility, 0.1) for volatility in (0.3, 0.1, 0.3, 0.2)],
        risk_classes.RISK_FEATURES,
    )
    clusters = collect_values(
        risk_classes.assign_risk_clusters(profiles_df), "volatility", "cluster"
    )
    assert clusters == [(0.1, 1), (0.2, 2), (0.3, 3), (0.3, 3)]


def test_clustering_raises_on_low_explained_variance(spark, monkeypatch):
    monkeypatch.setattr(risk_classes, "_MAX_STARTS", 2)
    corners = [(str(n), float(n & 1), float(n & 2), float(n & 4)) for n in range(8)]
    with pytest.raises(RuntimeError, match="half of the variance"):
        risk_classes.assign_risk_clusters(
            spark.createDataFrame(corners, ["char_code", *risk_classes.RISK_FEATURES]),
            classes=2,
        )


def held_out(data_dir: str) -> list[dict]:
    dates = [row["rate_date"] for row in read_input_rows(data_dir, STAGE_RATES)]
    holdout_start = max(dates, default=date.max) - timedelta(days=59)
    return [
        {"rate_date": rate_date, "char_code": code, "actual": value}
        for code, returns in expected_returns(data_dir).items()
        for rate_date, value in returns.items()
        if rate_date >= holdout_start
    ]


def test_forecasts_cover_holdout_and_are_comparable_to_zero_baseline(
    spark, data_dir, sample_dir
):
    rows = collect_rows(forecasts.forecast_next_move(spark, data_dir))
    forecast = np.array([row.pop("forecast") for row in rows])
    actual = np.array([row["actual"] for row in rows])
    assert_same_rows(rows, held_out(data_dir))
    assert np.square(actual - forecast).sum() <= 1.05 * np.square(actual).sum()
    if data_dir == sample_dir:
        assert np.corrcoef(actual, forecast)[0, 1] >= 0.05


def test_large_move_predictions_cover_holdout_and_meet_min_auc(spark, data_dir):
    rows = collect_rows(forecasts.predict_large_moves(spark, data_dir))
    probabilities = np.array([row.pop("probability") for row in rows])
    expected = held_out(data_dir)
    for row in expected:
        row["is_large"] = abs(row.pop("actual")) >= 0.02
    assert_same_rows(rows, expected)
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if rows:
        is_large = np.array([row["is_large"] for row in rows])
        assert (
            np.mean(probabilities[is_large][:, None] > probabilities[~is_large]) >= 0.68
        )


@pytest.mark.parametrize(
    ("backtest", "prediction"),
    [
        (forecasts.backtest_momentum, "forecast"),
        (forecasts.backtest_warnings, "probability"),
    ],
)
def test_predictions_have_no_lookahead_bias(spark, awkward_dir, backtest, prediction):
    def predict_through_day_120(future_scale: float) -> list[tuple]:
        returns_df = compute_clean_returns(read_table(spark, awkward_dir, STAGE_RATES))
        scale = when(col("rate_date") >= day(120), future_scale).otherwise(1)
        result_df = backtest(
            returns_df.withColumn("log_return", col("log_return") * scale), day(90)
        )
        return collect_values(
            result_df.where(col("rate_date") <= day(120)),
            "rate_date",
            "char_code",
            prediction,
        )

    assert predict_through_day_120(1) == predict_through_day_120(-3)


def test_synthetic_regimes_are_recovered_at_any_volatility_scale(spark):
    rng = np.random.default_rng(0)
    true_regimes = {}
    rows = [quote("FEW", offset, 1 + offset) for offset in range(20)]
    for code, scale, length in (
        ("LOW", 0.001, 400),
        ("MID", 0.005, 250),
        ("TOP", 0.02, 330),
    ):
        rate = 1000.0
        for offset in range(length):
            true_regimes[code, day(offset)] = (
                "turbulent" if offset // 50 % 3 == 1 else "calm"
            )
            if day(offset).weekday() < 5:
                rate *= math.exp(
                    rng.normal()
                    * scale
                    * (4 if true_regimes[code, day(offset)] == "turbulent" else 1)
                )
            rows.append(quote(code, offset, f"{rate:.6f}"))
    labelled = collect_rows(regimes.label_regimes(make_df(spark, STAGE_RATES, rows)))
    assert len(labelled) == len(rows)
    labelled = [row for row in labelled if row["char_code"] != "FEW"]
    assert (
        statistics.fmean(
            row["regime"] == true_regimes[row["char_code"], row["rate_date"]]
            for row in labelled
        )
        >= 0.95
    )
    assert all(
        2.5 < row["turbulent_volatility"] / row["calm_volatility"] < 6
        for row in labelled
    )


def test_every_valid_quote_is_assigned_a_regime(spark, data_dir):
    labelled = collect_rows(regimes.volatility_regimes(spark, data_dir))
    expected = [
        (code, rate_date)
        for code, rates in read_unit_rates(data_dir).items()
        for rate_date, _ in rates
    ]
    assert sorted((row["char_code"], row["rate_date"]) for row in labelled) == expected
    assert all(
        0 <= row[name] <= 1
        for row in labelled
        for name in ("turbulent_probability", "forward_probability")
    )
    assert all(
        0 < row["calm_volatility"] <= row["turbulent_volatility"] for row in labelled
    )


def test_regime_fit_converges_at_default_tolerance(spark, sample_dir):
    stage_df = read_table(spark, sample_dir, STAGE_RATES)
    fits = (
        regimes.label_regimes(stage_df),
        regimes.label_regimes(stage_df, tolerance=1e-8),
    )
    default_probs, strict_probs = (
        [
            row[-1]
            for row in collect_values(fit, *STAGE_RATES.key, "turbulent_probability")
        ]
        for fit in fits
    )
    assert default_probs == pytest.approx(strict_probs, abs=0.002)


def test_forward_probability_does_not_anticipate_regime_change(spark):
    returns = [0.001, -0.001] * 50 + [0, 0, 0] + [0.05, -0.05] * 10
    rows = [
        quote("USD", offset, f"{100 * math.exp(total):.6f}")
        for offset, total in enumerate(np.cumsum(returns))
    ]
    labelled = {
        row["rate_date"]: row
        for row in collect_rows(
            regimes.label_regimes(make_df(spark, STAGE_RATES, rows))
        )
    }
    before_onset, onset, after_onset = (
        labelled[day(offset)] for offset in (102, 103, 110)
    )
    assert (
        before_onset["forward_probability"] < 0.1
        and before_onset["turbulent_probability"] > 0.5
    )
    assert (
        onset["forward_probability"] > 0.9
        and onset["is_unusual"]
        and not after_onset["is_unusual"]
    )


def test_move_quantiles_are_within_rank_error(spark, data_dir):
    abs_changes = defaultdict(list)
    for row in run_duckdb_query(data_dir, load_sql("daily_moves")):
        for period in (
            (f"{row['rate_date']:%Y-%m}", "all")
            if row["rate_change_pct"] is not None
            else ()
        ):
            abs_changes[period].append(abs(row["rate_change_pct"]))
    rows = collect_rows(alert_log.approx_move_quantiles(spark, data_dir))
    assert sorted((row["period"], row["moves"]) for row in rows) == sorted(
        (p, len(v)) for p, v in abs_changes.items()
    )
    for row in rows:
        for name, fraction in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_is_quantile(row[name], abs_changes[row["period"]], fraction)


def test_lag_percentiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for record in read_input_rows(data_dir, TOPIC_RECORDS):
        commit_ms = by_hand.parse_json_object(record["record_value"]).get("ts_ms")
        appended_at = record["appended_at"]
        if type(commit_ms) is int and commit_ms >= 0:
            lag_ms = (appended_at - EPOCH) // timedelta(milliseconds=1) - commit_ms
            lags[appended_at.date(), record["topic_partition"]].append(lag_ms)
    for row in collect_rows(traffic.approx_replication_lag(spark, data_dir)):
        values = lags.pop((row["appended_date"], row["topic_partition"]))
        assert (row["records"], row["max_lag_ms"]) == (len(values), max(values))
        assert_is_quantile(row["p50_ms"], values, 0.5)
        assert_is_quantile(row["p99_ms"], values, 0.99)
    assert not lags


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in run_duckdb_query(
        data_dir,
        f"SELECT *, epoch_us(committed_at) AS micros FROM ({load_sql('delivered_changes')})",
    ):
        committed_at = EPOCH + timedelta(microseconds=row["micros"])
        for period in (f"{committed_at:%Y-%m-%d}", f"{committed_at:%Y-%m}", "all"):
            keys_by_period[period].append((row["rate_date"], row["char_code"]))
    for row in collect_rows(traffic.approx_distinct_quotes(spark, data_dir)):
        keys = keys_by_period.pop(row["period"])
        assert row["deliveries"] == len(keys)
        assert row["quotes"] == pytest.approx(len(set(keys)), rel=0.05, abs=2)
        assert row["currencies"] == pytest.approx(
            len({code for _, code in keys}), rel=0.05, abs=2
        )
    assert not keys_by_period
