"""Evaluation of logged forecasts and stored backtests against actual prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import count_business_days
from pricepanel.functions.metrics import (
    absolute_error,
    unrounded_metrics,
    percentage_error,
    rounded_metrics,
)
from pricepanel.functions.numbers import is_finite, round_half_even
from pricepanel.operators.quality import RANK_ACCURACY
from pricepanel.operators.series import date_window, get_valid_closes

RUN_KEY = ("stock", "model_type", "run_date")
BACKTEST_KEY = ("stock", "model_type", "training_date")

# Decimal places used in the daily performance log.
LOG_DIGITS = 3


def filter_valid_forecasts(log_df: DataFrame) -> DataFrame:
    """Keep log rows with a finite forecast and convert model types to upper case."""
    return log_df.filter(is_finite("forecast")).withColumn(
        "model_type", F.upper("model_type")
    )


def deduplicate_forecasts(log_df: DataFrame) -> DataFrame:
    """Keep the first valid forecast logged per run and trade date, dropping rows without a run date."""
    valid_df = filter_valid_forecasts(log_df).filter(F.col("run_date").isNotNull())
    return valid_df.groupBy(*RUN_KEY, "trade_date").agg(
        F.min_by("forecast", "forecast_id").alias("forecast")
    )


def forecasts_ahead(log_df: DataFrame) -> DataFrame:
    """Return deduplicated forecasts whose run date precedes their trade date."""
    return deduplicate_forecasts(log_df.filter(F.col("run_date") < F.col("trade_date")))


def actuals(prices: DataFrame) -> DataFrame:
    """Return the finite close per stock and day, rounded to cents, as ``actual``."""
    return get_valid_closes(prices).select(
        "stock", "trade_date", round_half_even("close_price", 2).alias("actual")
    )


def join_forecasts_to_actuals(log_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Join ``forecasts_ahead`` to actuals on stock and trade date."""
    # Logs cover weeks and prices cover years, so older prices are dropped at the scan, before any shuffle.
    recent_prices = prices.filter(
        F.col("trade_date") >= log_df.select(F.min("trade_date")).scalar()
    )
    return forecasts_ahead(log_df).join(actuals(recent_prices), ["stock", "trade_date"])


def filter_nonzero_actuals(matched_df: DataFrame) -> DataFrame:
    """Drop rows with a zero actual, for which percentage error is undefined."""
    return matched_df.filter(F.col("actual") != 0)


def get_latest_forecast_per_day(matched_df: DataFrame) -> DataFrame:
    """Return the latest run's forecast and its actual per stock, model type and day."""
    return matched_df.groupBy("stock", "model_type", "trade_date").agg(
        F.max("run_date").alias("run_date"),
        F.max("actual").alias("actual"),
        F.max_by("forecast", "run_date").alias("forecast"),
    )


def compute_daily_errors(matched_df: DataFrame) -> DataFrame:
    """Build performance log rows comparing each close with the latest forecast made before it."""
    return get_latest_forecast_per_day(matched_df).withColumns(
        {
            "abs_error": round_half_even(absolute_error(), LOG_DIGITS),
            "pct_error": round_half_even(percentage_error(), LOG_DIGITS),
        }
    )


def compute_errors_by_lead(matched_df: DataFrame) -> DataFrame:
    """Compute error metrics per model type and lead time (business days from run date to trade date)."""
    lead_days = count_business_days("run_date", "trade_date").alias("lead_days")
    return (
        filter_nonzero_actuals(matched_df)
        .groupBy("model_type", lead_days)
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("stock").alias("stocks"),
            *unrounded_metrics("mae", "rmse", "mape", "wape"),
        )
    )


def estimate_error_percentiles(matched_df: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 percentage errors per model type and run."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        percentage_error(), list(percentiles.values()), RANK_ACCURACY
    )
    return (
        filter_nonzero_actuals(matched_df)
        .groupBy("model_type", "run_date")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def compare_model_types(matched_df: DataFrame) -> DataFrame:
    """Compare XGB and ET by MAPE and win count per stock, over the runs and days that both forecast."""
    pivoted_df = (
        filter_nonzero_actuals(matched_df)
        .groupBy("stock", "run_date", "trade_date")
        .agg(
            F.max("actual").alias("actual"),
            *(
                F.max(
                    F.when(F.col("model_type") == name.upper(), F.col("forecast"))
                ).alias(name)
                for name in ("xgb", "et")
            ),
        )
    )
    summary = (
        pivoted_df.dropna(subset=["xgb", "et"])
        .groupBy("stock")
        .agg(
            F.count("*").alias("contests"),
            *(
                round_half_even(F.avg(percentage_error(name)), 4).alias(f"{name}_mape")
                for name in ("xgb", "et")
            ),
            F.count_if(absolute_error("xgb") < absolute_error("et")).alias("xgb_wins"),
            F.count_if(absolute_error("et") < absolute_error("xgb")).alias("et_wins"),
        )
    )
    xgb, et = F.col("xgb_mape"), F.col("et_mape")
    return summary.withColumn(
        "best_model", F.when(xgb < et, "XGB").when(et < xgb, "ET").otherwise("TIE")
    )


def compute_accuracy_alerts(
    matched_df: DataFrame, window_size: int, threshold: float
) -> DataFrame:
    """Compute each model's rolling MAPE over ``window_size`` scored days, flagging threshold breaches and new alerts."""
    window = date_window("model_type")
    rolling_df = get_latest_forecast_per_day(
        filter_nonzero_actuals(matched_df)
    ).withColumns(
        {
            "day_no": F.row_number().over(window),
            "rolling_mape": round_half_even(
                F.avg(percentage_error()).over(window.rowsBetween(1 - window_size, 0)),
                4,
            ),
        }
    )
    flagged_df = rolling_df.filter(F.col("day_no") >= window_size).withColumn(
        "breach", F.col("rolling_mape") >= threshold
    )
    new_alert = F.col("breach") & ~F.lag("breach", 1, False).over(window)
    return flagged_df.select(
        "stock",
        "model_type",
        "trade_date",
        "rolling_mape",
        "breach",
        new_alert.alias("new_alert"),
    )


def compute_forecast_ranges(log_df: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and range of each run's forecasts."""
    low, high = F.min("forecast"), F.max("forecast")
    return (
        deduplicate_forecasts(log_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("forecast_days"),
            round_half_even(low, 2).alias("min_price"),
            round_half_even(high, 2).alias("max_price"),
            round_half_even(high - low, 2).alias("amplitude"),
            (100 * round_half_even(F.try_divide(high - low, low), 4)).alias(
                "amplitude_pct"
            ),
        )
    )


def get_latest_actuals(history: DataFrame) -> DataFrame:
    """Return each stock's latest close as ``actual``, with its ``actual_date``."""
    return history.groupBy("stock").agg(
        F.max("trade_date").alias("actual_date"),
        F.max_by("close_price", "trade_date").alias("actual"),
    )


def score_run(
    log_df: DataFrame, latest_actuals: DataFrame, run_date: Column, price_date: Column
) -> DataFrame:
    """Score one run's forecasts for ``price_date`` against ``get_latest_actuals`` output, even if a close is stale."""
    forecasts = deduplicate_forecasts(
        log_df.filter(
            (F.col("run_date") == run_date) & (F.col("trade_date") == price_date)
        )
    )
    error = round_half_even(absolute_error(), LOG_DIGITS)
    return forecasts.join(latest_actuals, "stock").select(
        "stock",
        "model_type",
        F.col("trade_date").alias("price_date"),
        "run_date",
        "actual_date",
        "actual",
        "forecast",
        error.alias("mae"),
        error.alias("rmse"),
        round_half_even(percentage_error(), LOG_DIGITS).alias("mape"),
    )


def find_missing_forecasts(
    log_df: DataFrame, model_types: Sequence[str], run_date: Column, price_date: Column
) -> DataFrame:
    """Find logged stocks and model types for which a run has no valid forecast for ``price_date``, with the reason."""
    reasons = ["not_in_run", "date_not_covered", "no_value"]
    dated_df = log_df.withColumns(
        {"due_run": run_date, "price_date": price_date}
    ).dropna(subset=["due_run", "price_date"])
    # Count how many of the three sequential checks each row passes, then take the max per stock and model type.
    checks_passed = (
        F.when(~F.col("run_date").eqNullSafe(F.col("due_run")), 0)
        .when(F.col("trade_date") != F.col("price_date"), 1)
        .when(is_finite("forecast"), 3)
        .otherwise(2)
    )
    model_aggs = [
        F.struct(
            F.lit(name).alias("model_type"),
            F.max(
                F.when(F.upper("model_type") == name, checks_passed).otherwise(0)
            ).alias("cleared"),
        )
        for name in map(str.upper, model_types)
    ]
    status_df = (
        dated_df.groupBy("stock", "due_run", "price_date")
        .agg(F.array(*model_aggs).alias("best"))
        .select("*", F.inline_outer("best"))
    )
    return status_df.filter(F.col("cleared") < len(reasons)).select(
        "stock",
        "model_type",
        F.col("due_run").alias("run_date"),
        "price_date",
        F.get(F.lit(reasons), "cleared").alias("reason"),
    )


def clean_backtest_points(points: DataFrame) -> DataFrame:
    """Return deduplicated backtest rows with a finite actual and forecast."""
    finite_df = points.filter(is_finite("actual") & is_finite("forecast"))
    return finite_df.select(
        *BACKTEST_KEY, "trade_date", "actual", "forecast"
    ).distinct()


def compute_backtest_metrics(points: DataFrame) -> DataFrame:
    """Compute the number of valid points, MAPE, MAE, RMSE and WAPE for each backtest."""
    metrics = rounded_metrics("mape", "mae", "rmse", "wape")
    return (
        clean_backtest_points(points)
        .groupBy(*BACKTEST_KEY)
        .agg(F.count("*").alias("points"), *metrics)
    )
