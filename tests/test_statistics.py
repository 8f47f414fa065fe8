"""Tests comparing statistical jobs that have no SQL equivalent with per-series reference implementations."""

import math
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from pricepanel.defaults import RECENT_AFTER
from pricepanel.plans import exploration, exploration_sql, monitoring
from pricepanel.plans.common_sql import SERIES, TICKS
from pricepanel.plans.monitoring_sql import MATCHED_FORECASTS
from tests.comparing import assert_rows_equal, by_stock, run_sql, to_tuples
from tests.market import series

NORMAL = NormalDist()


@pytest.fixture(params=["market", "awkward_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_closes(data_dir, after_date=None):
    rows_by_stock = by_stock(
        data_dir,
        f"WITH {SERIES} FROM series"
        + (f" WHERE trade_date > '{after_date}'" if after_date else ""),
    )
    return {
        stock: np.array([row["close_price"] for row in stock_rows])
        for stock, stock_rows in rows_by_stock.items()
    }


def iter_close_samples(data_dir):
    for span, after_date in (("all", None), ("recent", RECENT_AFTER)):
        for stock, closes in load_closes(data_dir, after_date).items():
            if len(closes) >= 20 and closes.min() < closes.max():
                yield stock, span, np.sort(closes)


def lower_tail(z):
    p = math.erfc(-z / math.sqrt(2)) / 2
    return p if p >= 1e-9 else 0.0


def test_kolmogorov_smirnov(spark, data_dir):
    expected = []
    for stock, span, closes in iter_close_samples(data_dir):
        n = len(closes)
        for scaling, values in (
            ("raw", closes),
            ("standardised", (closes - closes.mean()) / closes.std(ddof=1)),
        ):
            ks_stat = max(
                max(i / n - NORMAL.cdf(x), NORMAL.cdf(x) - (i - 1) / n)
                for i, x in enumerate(values, 1)
            )
            p_value = 2 * math.fsum(
                (-1) ** (k - 1) * math.exp(-2 * k * k * ks_stat**2 * n)
                for k in range(1, 300)
            )
            expected.append(
                (stock, span, scaling, n, ks_stat, p_value if p_value >= 1e-9 else 0.0)
            )
    assert_rows_equal(exploration.normality_ks(spark, data_dir), expected)


def test_shapiro_wilk(spark, data_dir):
    expected = []
    for stock, span, closes in iter_close_samples(data_dir):
        n = len(closes)
        scores = np.array([NORMAL.inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)])
        u = n**-0.5
        log_n = math.log(n)
        unit_scores = scores / np.linalg.norm(scores)
        last_weight = (
            unit_scores[-1]
            + 0.221157 * u
            - 0.147981 * u**2
            - 2.071190 * u**3
            + 4.434685 * u**4
            - 2.706056 * u**5
        )
        penultimate_weight = (
            unit_scores[-2]
            + 0.042981 * u
            - 0.293762 * u**2
            - 1.752461 * u**3
            + 5.682633 * u**4
            - 3.582633 * u**5
        )
        inner_weights = (
            scores[2:-2]
            / np.linalg.norm(scores[2:-2])
            * math.sqrt(1 - 2 * last_weight**2 - 2 * penultimate_weight**2)
        )
        w_stat = (
            np.corrcoef(
                [
                    -last_weight,
                    -penultimate_weight,
                    *inner_weights,
                    penultimate_weight,
                    last_weight,
                ],
                closes,
            )[0, 1]
            ** 2
        )
        mean = -1.5861 - 0.31082 * log_n - 0.083751 * log_n**2 + 0.0038915 * log_n**3
        stddev = math.exp(-0.4803 - 0.082676 * log_n + 0.0030302 * log_n**2)
        expected.append(
            (stock, span, n, w_stat, lower_tail((mean - math.log(1 - w_stat)) / stddev))
        )
    assert_rows_equal(exploration.normality_shapiro_wilk(spark, data_dir), expected)


def test_shapiro_wilk_matches_known_result_for_one_to_twenty(spark, make_market):
    data_dir = make_market(
        raw_prices=series("A", [float(value) for value in range(1, 21)])
    )
    for row in exploration.normality_shapiro_wilk(spark, data_dir).collect():
        assert (row.statistic, row.p_value) == pytest.approx((0.9604, 0.5514), abs=1e-4)


def partial_autocorrelations(data_dir):
    for stock, closes in load_closes(data_dir).items():
        if len(closes) >= 64 and closes.min() < closes.max():
            centred = closes - closes.mean()
            acf = np.array(
                [centred[lag:] @ centred[: len(centred) - lag] for lag in range(32)]
            ) / (centred @ centred)
            for order in range(1, 32):
                toeplitz = acf[np.abs(np.subtract.outer(range(order), range(order)))]
                pacf = np.linalg.solve(toeplitz, acf[1 : order + 1])[-1]
                yield stock, order, pacf, bool(
                    abs(pacf) > 1.96 / math.sqrt(len(closes))
                )


def test_partial_autocorrelation_solves_the_yule_walker_equations(spark, data_dir):
    assert_rows_equal(
        exploration.partial_autocorrelation(spark, data_dir),
        partial_autocorrelations(data_dir),
        1e-7,
    )


def fit_dickey_fuller(values, lags, start_index):
    """Fit a Dickey-Fuller regression and return its AIC and t-statistic, or None for a singular or exact fit."""
    diffs = np.diff(values)
    indices = np.arange(start_index, len(diffs))
    x = np.column_stack(
        [
            values[indices],
            np.ones(len(indices)),
            *(diffs[indices - lag] for lag in range(1, lags + 1)),
        ]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(x, diffs[indices], rcond=1e-12)
    rss = np.square(diffs[indices] - x @ coefficients).sum()
    if rank < x.shape[1] or rss <= 1e-18 * np.square(diffs[indices]).sum():
        return None
    std_error = math.sqrt(
        rss / (len(indices) - rank) * np.square(np.linalg.pinv(x)[0]).sum()
    )
    return (
        len(indices) * math.log(rss / len(indices)) + 2 * rank,
        coefficients[0] / std_error,
    )


def unit_root_rows(data_dir):
    for stock, closes in load_closes(data_dir).items():
        for variant, values in (("level", closes), ("difference", np.diff(closes))):
            n = len(values)
            max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
            fits = (
                [
                    fit_dickey_fuller(values, lags, max_lags)
                    for lags in range(max_lags + 1)
                ]
                if n >= 30
                else [None]
            )
            if None in fits:
                continue
            lags = min(range(max_lags + 1), key=lambda order: fits[order][0])
            adf_stat = fit_dickey_fuller(values, lags, lags)[1]
            z = (
                2.1659 + 1.4412 * adf_stat + 0.038269 * adf_stat**2
                if adf_stat <= -1.61
                else 1.7339
                + 0.93202 * adf_stat
                - 0.12745 * adf_stat**2
                - 0.010368 * adf_stat**3
            )
            p_value = (
                1.0 if adf_stat > 2.74 else 0.0 if adf_stat < -18.83 else lower_tail(z)
            )
            yield stock, variant, lags, n - 1 - lags, adf_stat, p_value, p_value < 0.05


def test_unit_root_test_matches_separate_regressions_per_lag_order(spark, data_dir):
    assert_rows_equal(
        exploration.unit_root_test(spark, data_dir), unit_root_rows(data_dir), 1e-7
    )


def test_exploratory_report_matches_individual_analyses(spark, data_dir, out_dir):
    outlier_counts = Counter(
        run_sql(data_dir, exploration_sql.PRICE_OUTLIERS)["stock"].to_pylist()
    )
    is_normal_by_stock = {
        row[0]: row[-1] >= 0.05
        for row in to_tuples(run_sql(data_dir, exploration_sql.NORMALITY_K2))
        if row[1] == "all"
    }
    decompositions = by_stock(data_dir, exploration_sql.SEASONAL_DECOMPOSITION)
    stationary_series = {row[:2] for row in unit_root_rows(data_dir) if row[-1]}
    significant_lag_counts = defaultdict(int)
    closes = load_closes(data_dir)
    for stock, _, _, is_significant in partial_autocorrelations(data_dir):
        significant_lag_counts[stock] += is_significant
    expected = [
        (
            stock,
            len(closes[stock]),
            closes[stock].mean(),
            outlier_counts[stock],
            is_normal_by_stock[stock],
            np.ptp([row["seasonal"] for row in decompositions[stock]]),
            lag_count,
            (
                0
                if (stock, "level") in stationary_series
                else 1 if (stock, "difference") in stationary_series else None
            ),
        )
        for stock, lag_count in significant_lag_counts.items()
    ]
    assert_rows_equal(
        exploration.exploratory_report(spark, data_dir, out_dir), expected
    )


def assert_within_rank_error(estimates, probabilities, values, relative_error):
    assert (
        min(values) <= estimates[0]
        and list(estimates) == sorted(estimates)
        and estimates[-1] <= max(values)
    )
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            sum(value < estimate for value in values)
            <= (probability + relative_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - relative_error) * len(values) - 1
        )


def test_approx_tick_quartiles_are_within_rank_error(spark, data_dir):
    prices_by_stock = dict(
        to_tuples(
            run_sql(
                data_dir,
                f"WITH {TICKS} SELECT stock, list(price) FROM ticks GROUP BY stock",
            )
        )
    )
    for stock, n, min_price, *quartiles, max_price in to_tuples(
        exploration.approx_tick_quartiles(spark, data_dir)
    ):
        prices = prices_by_stock.pop(stock)
        assert (n, min_price, max_price) == (len(prices), min(prices), max(prices))
        assert_within_rank_error(quartiles, (0.25, 0.5, 0.75), prices, 0.001)
    assert not prices_by_stock


def test_approx_error_percentiles_are_within_rank_error(spark, data_dir):
    sql = f"WITH {MATCHED_FORECASTS} SELECT model_type, run_date, list(share) FROM pairs WHERE actual <> 0 GROUP BY ALL"
    errors_by_run = {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, sql))}
    for model_type, run_date, n, *estimates in to_tuples(
        monitoring.approx_error_percentiles(spark, data_dir)
    ):
        errors = errors_by_run.pop((model_type, run_date))
        assert n == len(errors)
        assert_within_rank_error(estimates, (0.5, 0.9, 0.99), errors, 0.001)
    assert not errors_by_run


def test_approx_active_stocks_match_exact_counts_within_tolerance(spark, data_dir):
    sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT stock), count(DISTINCT (stock, day))
        FROM (
            SELECT *, (quoted_at + to_minutes(utc_offset_minutes))::DATE AS day, strftime(day, '%Y-%m') AS month
            FROM price_ticks
        )
        WHERE isfinite(price) GROUP BY ROLLUP (month)"""
    exact_counts = {
        period: counts for period, *counts in to_tuples(run_sql(data_dir, sql))
    }
    for period, row_count, *estimates in to_tuples(
        exploration.approx_active_stocks(spark, data_dir)
    ):
        expected_row_count, *counts = exact_counts.pop(period)
        assert row_count == expected_row_count
        assert estimates == pytest.approx(counts, rel=0.03, abs=1)
    assert not exact_counts
