"""Jobs that trade on moving-average crossovers and serve the chart page."""

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import CHART_DAYS, LONG_WINDOW, SHORT_WINDOW
from pricepanel.functions.numbers import is_finite
from pricepanel.models.settings import BOOSTED, resolve_model_types
from pricepanel.operators import advice, charts, trading
from pricepanel.operators.bars import build_minute_bars
from pricepanel.operators.evaluation import (
    compute_backtest_metrics,
    deduplicate_forecasts,
    compute_forecast_ranges,
    forecasts_ahead,
)
from pricepanel.operators.features import feature_rows
from pricepanel.operators.series import (
    convert_closes_to_cents,
    last_rows,
    max_subquery,
    get_valid_closes,
)
from pricepanel.session import materialize
from pricepanel.sources.warehouse import read_input


def _read_closes_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_closes_to_cents(
        get_valid_closes(read_input(spark, data_dir, "raw_prices"))
    )


def crossover_signals(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Return each stock's daily price and two moving averages, with buy and sell signals at crossovers."""
    return trading.build_signal_table(
        _read_closes_in_cents(spark, data_dir), short, long
    )


def intraday_crossover_signals(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compute buy and sell signals on one-minute bars built from the full quote feed."""
    return trading.compute_intraday_signals(
        convert_closes_to_cents(
            build_minute_bars(read_input(spark, data_dir, "price_ticks"))
        ),
        short,
        long,
    )


def crossover_trading_profit(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compute the profit from trading one share of each stock on every signal."""
    return trading.compute_trading_profit(
        _read_closes_in_cents(spark, data_dir), short, long
    )


def round_trip_trades(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Build a trade ledger that pairs each buy with its closing sell, including gain and holding period."""
    return trading.build_trade_ledger(
        _read_closes_in_cents(spark, data_dir), short, long
    )


def crossover_window_sweep(
    spark: SparkSession,
    data_dir: str,
    shorts: Sequence[int] = (3, 5, 10),
    longs: Sequence[int] = (15, 30, 60),
) -> DataFrame:
    """Rank pairs of moving-average window lengths by trading gain for each stock."""
    return trading.sweep_window_pairs(
        _read_closes_in_cents(spark, data_dir), list(product(shorts, longs))
    )


def forecast_recommendations(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Recommend buy, sell or hold for each logged run by appending its forecasts to the prices as of its run date."""
    forecasts = forecasts_ahead(read_input(spark, data_dir, "forecast_log"))
    return advice.compute_run_advice(
        forecasts, _read_closes_in_cents(spark, data_dir), short, long
    )


def score_recommendations(
    spark: SparkSession,
    data_dir: str,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataFrame:
    """Compare each run's recommendation with the one implied by actual closes, and compute the gain from following it.

    A run is evaluated once its stock has a close on or after its last forecast date.
    """
    forecasts = materialize(
        forecasts_ahead(read_input(spark, data_dir, "forecast_log"))
    )
    return advice.evaluate_advice(
        forecasts, _read_closes_in_cents(spark, data_dir), short, long
    )


def validate_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to chart page requests and report the first validation error for each."""
    return charts.validate_requests(
        read_input(spark, data_dir, "chart_requests"),
        read_input(spark, data_dir, "raw_prices"),
    )


def signals_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals for each valid request using its stock, window lengths and start date."""
    return charts.compute_request_signals(
        materialize(validate_chart_requests(spark, data_dir)),
        _read_closes_in_cents(spark, data_dir),
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    stock: str | None = None,
    start_date: dt.date | None = None,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
    model_type: str = BOOSTED,
) -> DataFrame:
    """Build the chart series for one or all stocks: history, latest forecasts and latest backtest.

    Includes moving averages and signals computed over the full history. ``start_date`` defaults to two
    weeks before the latest price.
    """
    trading.validate_windows(short, long)
    matches_model_type = (
        F.col("model_type") == resolve_model_types(model_type)[0].upper()
    )
    matches_stock = F.col("stock") == stock if stock else F.lit(True)
    prices = read_input(spark, data_dir, "raw_prices")
    forecast_log = read_input(spark, data_dir, "forecast_log")
    points = read_input(spark, data_dir, "backtest_points")

    history = feature_rows(prices.filter(matches_stock)).withColumnRenamed(
        "close_price", "price"
    )
    forecasts = deduplicate_forecasts(
        forecast_log.filter(
            matches_stock
            & (F.col("run_date") == max_subquery(forecast_log, "run_date"))
        )
    ).filter(matches_model_type)
    is_latest_backtest = (
        matches_stock
        & matches_model_type
        & is_finite("forecast")
        & (F.col("training_date") == max_subquery(points, "training_date"))
    )
    backtest = (
        points.filter(is_latest_backtest)
        .select("stock", "trade_date", F.col("forecast").alias("price"))
        .distinct()
    )

    series = charts.build_chart_series(
        history, forecasts.withColumnRenamed("forecast", "price"), backtest, short, long
    )
    return series.filter(
        F.col("trade_date")
        >= (start_date or F.date_sub(max_subquery(prices), CHART_DAYS))
    )


def dashboard_summary(
    spark: SparkSession, data_dir: str, model_type: str = BOOSTED
) -> DataFrame:
    """Return each stock's latest forecast range and latest backtest error metrics, shown beside its chart.

    The corresponding columns are null for a stock with no forecast or no backtest.
    """
    matches_model_type = (
        F.col("model_type") == resolve_model_types(model_type)[0].upper()
    )
    ranges = compute_forecast_ranges(
        read_input(spark, data_dir, "forecast_log")
    ).filter(matches_model_type)
    scores = compute_backtest_metrics(
        read_input(spark, data_dir, "backtest_points")
    ).filter(matches_model_type)
    latest_range = last_rows(ranges, 1, "run_date").drop("model_type")
    return latest_range.join(
        last_rows(scores, 1, "training_date").drop("model_type"), "stock", "full"
    )
