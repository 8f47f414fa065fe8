"""Augmented Dickey-Fuller (ADF) tests on each stock's closes and their first differences."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.distributions import normal_cdf, polynomial
from pricepanel.functions.numbers import zero_if_negligible
from pricepanel.operators.series import by_stock

MIN_VALUES = 30
SIGNIFICANCE = 0.05

# A regressor or target is collinear with the preceding columns if its relative residual norm is below this.
COLLINEARITY_TOLERANCE = 1e-9

# J. G. MacKinnon's (1994) p-value surface for a regression with a constant: polynomials in the
# statistic below and above the switch point, highest power first, and the range in which they are valid.
SMALL_P_COEFFICIENTS = (0.038269, 1.4412, 2.1659)
LARGE_P_COEFFICIENTS = (-0.010368, -0.12745, 0.93202, 1.7339)
SWITCH_POINT = -1.61
MIN_STATISTIC = -18.83
MAX_STATISTIC = 2.74


def _compute_r_factor(values: np.ndarray, lags: int) -> np.ndarray | None:
    """Return the QR factor R of [1, lagged level, lagged diffs, diff], or None for a singular or exact fit."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    design = np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )
    r_factor = np.linalg.qr(design, mode="r")
    return (
        r_factor
        if np.all(
            np.abs(r_factor.diagonal())
            > COLLINEARITY_TOLERANCE * np.linalg.norm(design, axis=0)
        )
        else None
    )


def _run_adf_test(values: np.ndarray) -> tuple[int | None, float | None]:
    """Return the lag order with the lowest AIC and the t-statistic of the lagged level at that order."""
    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    full_r = _compute_r_factor(values, max_lags)
    if full_r is None:
        return None, None
    # The models are nested, so one decomposition gives the residual sum of squares for every lag order.
    rss = np.cumsum(full_r[:1:-1, -1] ** 2)[::-1]
    lags = int(
        np.argmin(
            (len(values) - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
        )
    )
    best_r = _compute_r_factor(values, lags)
    if best_r is None:
        return None, None
    r_inv_row = np.linalg.inv(best_r[:-1, :-1])[1]
    residual_std = abs(best_r[-1, -1]) / math.sqrt(len(values) - 2 * lags - 3)
    return lags, r_inv_row @ best_r[:-1, -1] / (
        residual_std * np.linalg.norm(r_inv_row)
    )


def _run_adf_batch(series: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_run_adf_test(values) for values in series], columns=["lags_used", "statistic"]
    )


def _with_p_value(results: DataFrame) -> DataFrame:
    statistic = F.col("statistic")
    small_p_score = polynomial("statistic", SMALL_P_COEFFICIENTS)
    large_p_score = polynomial("statistic", LARGE_P_COEFFICIENTS)
    p_value = (
        F.when(statistic > MAX_STATISTIC, 1.0)
        .when(statistic < MIN_STATISTIC, 0.0)
        .otherwise(zero_if_negligible(normal_cdf("score")))
    )
    scored_df = results.withColumn(
        "score",
        F.when(statistic <= SWITCH_POINT, small_p_score).otherwise(large_p_score),
    )
    return scored_df.select(*results.columns, p_value.alias("p_value"))


def run_unit_root_tests(closes: DataFrame) -> DataFrame:
    """Run an ADF test for each stock and variant with at least 30 values. Singular or exact fits are dropped.

    Spark builds the series and computes the p-value; only the least-squares step runs in NumPy.
    """
    levels_df = (
        by_stock(closes)
        .groupBy("stock")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_date", "close_price")))[
                "close_price"
            ].alias("level")
        )
    )
    num_diffs = F.size("level") - 1
    diffs = F.zip_with(
        F.slice("level", 2, num_diffs),
        F.slice("level", 1, num_diffs),
        lambda curr, prev: curr - prev,
    )
    variants = F.create_map(F.lit("level"), F.col("level"), F.lit("difference"), diffs)
    series_df = levels_df.select(
        "stock", F.explode(variants).alias("variant", "values")
    ).where(F.size("values") >= MIN_VALUES)
    # Marked as non-deterministic only to prevent the filter on its result from evaluating the UDF twice.
    adf_udf = F.pandas_udf(
        _run_adf_batch, "lags_used int, statistic double"
    ).asNondeterministic()
    fitted_df = series_df.withColumn("fit", adf_udf("values")).where(
        F.col("fit.statistic").isNotNull()
    )
    results_df = fitted_df.select(
        "stock",
        "variant",
        "fit.lags_used",
        (F.size("values") - 1 - F.col("fit.lags_used"))
        .cast("bigint")
        .alias("observations"),
        "fit.statistic",
    )
    return _with_p_value(results_df).withColumn(
        "stationary", F.col("p_value") < SIGNIFICANCE
    )
