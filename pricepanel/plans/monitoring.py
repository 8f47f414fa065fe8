"""Jobs that monitor the accuracy of logged forecasts and stored backtests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import MAPE_LIMIT
from pricepanel.models.settings import MODEL_TYPES, resolve_model_types
from pricepanel.operators import evaluation
from pricepanel.operators.features import feature_rows
from pricepanel.operators.series import filter_by_symbol, max_subquery
from pricepanel.plans.stages import backfill_performance
from pricepanel.session import materialize
from pricepanel.sources.warehouse import Warehouse, read_input

DAILY_KEY = ["stock", "model_type", "price_date", "run_date"]
DAILY_PERFORMANCE = """stock string, model_type string, price_date date, run_date date, actual_date date, actual double,
    forecast double, mae double, rmse double, mape double, logged_at timestamp"""


def _read_matched_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_forecasts_to_actuals(
        read_input(spark, data_dir, "forecast_log"),
        read_input(spark, data_dir, "raw_prices"),
    )


def daily_forecast_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_type: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Score the latest run's forecasts for the latest price date. Both dates are computed across all stocks.

    New scores are appended to ``daily_performance``. Forecasts that cannot be scored overwrite
    ``unscored_forecasts`` instead of failing the job.
    """
    model_types = [name.upper() for name in resolve_model_types(model_type)]
    store = Warehouse(spark, out_dir)
    full_log = read_input(spark, data_dir, "forecast_log")
    closes = materialize(
        evaluation.get_latest_actuals(
            feature_rows(read_input(spark, data_dir, "raw_prices"))
        )
    )
    latest_dates = closes.agg(
        F.max("actual_date"), max_subquery(full_log, "run_date")
    ).first()
    price_date, run_date = (F.lit(date).cast("date") for date in latest_dates)

    log = filter_by_symbol(full_log, symbol)
    scores = evaluation.score_run(log, closes, run_date, price_date).filter(
        F.col("model_type").isin(model_types)
    )
    performance = store.table("daily_performance", DAILY_PERFORMANCE)
    existing_scores = performance.read().filter(F.col("price_date") == price_date)
    performance.append(
        scores.join(existing_scores, DAILY_KEY, "left_anti").withColumn(
            "logged_at", F.current_timestamp()
        )
    )
    # Add a placeholder row (null run_date) per stock with history, so stocks that were never forecast are reported too.
    expected = log.unionByName(
        filter_by_symbol(closes, symbol).select("stock"), allowMissingColumns=True
    )
    store.table("unscored_forecasts").replace(
        evaluation.find_missing_forecasts(expected, model_types, run_date, price_date)
    )
    return scores


def missing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks and model types that the daily evaluation cannot score, with the reason."""
    log = read_input(spark, data_dir, "forecast_log")
    history = feature_rows(read_input(spark, data_dir, "raw_prices"))
    return evaluation.find_missing_forecasts(
        log, MODEL_TYPES, max_subquery(log, "run_date"), max_subquery(history)
    )


def backfill_performance_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the latest prior forecast for every historical close and upsert into ``performance_history``.

    Only new or changed rows are written, so reruns are idempotent.
    """
    log, prices = (
        read_input(spark, data_dir, name) for name in ("forecast_log", "raw_prices")
    )
    return backfill_performance(Warehouse(spark, out_dir), log, prices)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors by lead time in business days, across all stocks and runs."""
    return evaluation.compute_errors_by_lead(_read_matched_forecasts(spark, data_dir))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's percentage error percentiles across all stocks, with a relative rank error of 0.001."""
    return evaluation.estimate_error_percentiles(
        _read_matched_forecasts(spark, data_dir)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's best model type by live accuracy, using only dates forecast by both types."""
    return evaluation.compare_model_types(_read_matched_forecasts(spark, data_dir))


def rolling_accuracy_alerts(
    spark: SparkSession, data_dir: str, days: int = 5, mape_limit: float = MAPE_LIMIT
) -> DataFrame:
    """Compute each model's rolling live MAPE over ``days`` scored days and flag values at or above ``mape_limit``."""
    return evaluation.compute_accuracy_alerts(
        _read_matched_forecasts(spark, data_dir), days, mape_limit
    )


def forecast_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum price, maximum price and range of every logged forecast path."""
    return evaluation.compute_forecast_ranges(
        read_input(spark, data_dir, "forecast_log")
    )


def backtest_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE, MAE, RMSE and WAPE for every stored backtest."""
    return evaluation.compute_backtest_metrics(
        read_input(spark, data_dir, "backtest_points")
    )
