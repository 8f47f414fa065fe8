"""Jobs for data quality checks and exploratory analysis of each stock's time series."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import RECENT_AFTER
from pricepanel.operators import distribution, dynamics, normality, quality
from pricepanel.operators.series import (
    convert_closes_to_cents,
    daily_closes,
    get_head_and_tail,
    get_valid_closes,
)
from pricepanel.operators.stationarity import SIGNIFICANCE, run_unit_root_tests
from pricepanel.sources.schemas import INPUT_SCHEMAS
from pricepanel.sources.warehouse import (
    Warehouse,
    read_with_inferred_schema,
    read_input,
)

SEASON_ROWS = 12
MAX_LAG = 31


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_closes(read_input(spark, data_dir, "raw_prices"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw prices per stock and overall: row count, date range, duplicates, missing/zero closes, weekend rows.

    Raises ValueError if a column is missing or has the wrong type.
    """
    prices = read_with_inferred_schema(spark, data_dir, "raw_prices")
    quality.require_columns(prices, INPUT_SCHEMAS["raw_prices"])
    return quality.profile_prices(prices)


def series_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last rows of each stock's history."""
    return get_head_and_tail(
        daily_closes(read_input(spark, data_dir, "raw_prices")), rows
    )


def weekday_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of days with a close, by day of week, within each stock's date range."""
    return quality.compute_weekday_coverage(_read_closes(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's missing business days, distinguishing market holidays from stock-specific gaps."""
    return quality.find_observation_gaps(_read_closes(spark, data_dir))


def horizon_business_days(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Compare each horizon's weekend-adjusted length with the number of trading days observed per stock."""
    return quality.count_horizon_trading_days(_read_closes(spark, data_dir), horizons)


def approx_tick_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's price quartiles over the full tick feed, with a relative rank error of 0.001."""
    return quality.estimate_tick_quartiles(read_input(spark, data_dir, "price_ticks"))


def approx_active_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock and stock-day counts in the tick feed, per month and overall, to within about 1%."""
    return quality.estimate_feed_coverage(read_input(spark, data_dir, "price_ticks"))


def price_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each stock's closes."""
    return distribution.summarise_closes(_read_closes(spark, data_dir))


def box_stats_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of each stock's prices, overall and by calendar dimension, to show seasonality."""
    return distribution.calendar_boxes(
        convert_closes_to_cents(_read_closes(spark, data_dir))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a stock's price falls outside its IQR fences."""
    return distribution.outlying_days(
        convert_closes_to_cents(_read_closes(spark, data_dir))
    )


def price_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = 20,
    recent_after: dt.date = RECENT_AFTER,
) -> DataFrame:
    """Compute an equal-width histogram of each stock's prices, for its full history and for the recent period."""
    return distribution.histogram(
        distribution.in_spans(
            convert_closes_to_cents(_read_closes(spark, data_dir)), recent_after
        ),
        bins,
    )


def normality_k2(
    spark: SparkSession, data_dir: str, recent_after: dt.date = RECENT_AFTER
) -> DataFrame:
    """Run the D'Agostino-Pearson normality test per stock, on all closes and on recent closes."""
    return normality.omnibus_test(
        distribution.in_spans(_read_closes(spark, data_dir), recent_after)
    )


def normality_ks(
    spark: SparkSession, data_dir: str, recent_after: dt.date = RECENT_AFTER
) -> DataFrame:
    """Run the Kolmogorov-Smirnov normality test per stock, on all closes and on recent closes."""
    return normality.kolmogorov_smirnov_test(
        distribution.in_spans(_read_closes(spark, data_dir), recent_after)
    )


def normality_shapiro_wilk(
    spark: SparkSession, data_dir: str, recent_after: dt.date = RECENT_AFTER
) -> DataFrame:
    """Run the Shapiro-Wilk normality test per stock, on all closes and on recent closes."""
    return normality.shapiro_wilk_test(
        distribution.in_spans(_read_closes(spark, data_dir), recent_after)
    )


def first_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between consecutive closes for each stock."""
    return dynamics.compute_first_differences(
        daily_closes(read_input(spark, data_dir, "raw_prices"))
    )


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, period: int = SEASON_ROWS
) -> DataFrame:
    """Decompose each stock's closes into trend, seasonal and residual components. ``period`` is measured in rows."""
    return dynamics.decompose(_read_closes(spark, data_dir), period)


def autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute each stock's autocorrelation by lag, with its significance band."""
    return dynamics.explode_autocorrelations(
        dynamics.compute_correlograms(_read_closes(spark, data_dir), max_lag)
    )


def partial_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute each stock's partial autocorrelation by lag. Significant lags are good feature candidates."""
    return dynamics.compute_partial_autocorrelations(
        dynamics.compute_correlograms(_read_closes(spark, data_dir), max_lag)
    )


def unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each stock's closes and their first differences for stationarity."""
    return run_unit_root_tests(_read_closes(spark, data_dir))


def exploratory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one summary row for each stock with enough observations and variance for every analysis.

    The underlying analysis tables are written to ``exploration/``.
    """
    store = Warehouse(spark, out_dir and f"{out_dir}/exploration")
    closes = store.table("series").replace(_read_closes(spark, data_dir))
    analyses = {
        "summary": distribution.summarise_closes(closes),
        "outliers": distribution.outlying_days(convert_closes_to_cents(closes)),
        "normality": normality.omnibus_test(closes.withColumn("span", F.lit("all"))),
        "seasonality": dynamics.decompose(closes, SEASON_ROWS),
        "autocorrelation": dynamics.compute_partial_autocorrelations(
            dynamics.compute_correlograms(closes, MAX_LAG)
        ),
        "stationarity": run_unit_root_tests(closes),
    }
    stored = store.replace_tables(analyses)
    differencing_order = F.when(
        F.col("stationary"), (F.col("variant") == "difference").cast("int")
    )
    aggregations = {
        "outliers": F.count("*").alias("outliers"),
        "normality": F.bool_and(F.col("p_value") >= SIGNIFICANCE).alias("is_normal"),
        "seasonality": (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
        "autocorrelation": F.count_if("significant")
        .cast("int")
        .alias("significant_lags"),
        "stationarity": F.min(differencing_order).alias("differences_needed"),
    }
    report = stored["summary"].select("stock", "n", "mean_close")
    for name, agg_expr in aggregations.items():
        report = report.join(
            stored[name].groupBy("stock").agg(agg_expr), "stock", "left"
        )
    return report.filter(F.col("significant_lags").isNotNull()).fillna({"outliers": 0})
