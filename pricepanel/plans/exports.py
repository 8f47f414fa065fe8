"""Jobs that export forecasts, backtests and daily error metrics as CSV files, using their published schemas."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.numbers import finite_or_null
from pricepanel.operators.evaluation import (
    BACKTEST_KEY,
    compute_backtest_metrics,
    compute_daily_errors,
    join_forecasts_to_actuals,
)
from pricepanel.operators.features import DEFAULT_FEATURES
from pricepanel.plans.forecasts import forecast_with_saved_models
from pricepanel.plans.monitoring import daily_forecast_evaluation
from pricepanel.plans.stages import METRICS
from pricepanel.sources.csv_files import REPORT_MODEL_NAMES
from pricepanel.sources.csv_log import CsvLog
from pricepanel.sources.tables import PartitionedCsvTable
from pricepanel.sources.warehouse import VERBATIM_CSV_OPTIONS, Warehouse, read_input

FORECAST_FILE = """trade_date date, stock string, day_of_month int, day_of_week int, week_of_month int, month int,
    quarter int, year int, close_lag_1 double, close_lag_2 double, close_ma_3 double, forecast double,
    model_type string, run_date date"""
FORECAST_HEADER = (
    "DATE",
    "STOCK",
    *map(str.upper, DEFAULT_FEATURES.names),
    "FORECAST",
    "MODEL_TYPE",
    "RUN_DATE",
)
BACKTEST_FILE = """trade_date date, actual double, price double, mape double, mae double, wape double, rmse double,
    model string, stock string, training_date date, class string"""
BACKTEST_HEADER = (
    "Date",
    "Actual",
    "Price",
    "MAPE",
    "MAE",
    "WAPE",
    "RMSE",
    "Model",
    "Stock",
    "Training_Date",
    "Class",
)
PERFORMANCE_FILE = """logged_at timestamp_ntz, model_name string, ticker_symbol string, mae double, rmse double,
    mape double"""
PERFORMANCE_HEADER = ("timestamp", "model_name", "ticker_symbol", "mae", "rmse", "mape")
PERFORMANCE_KEY = ("logged_at", "model_name", "ticker_symbol")
FILE_OPTIONS = VERBATIM_CSV_OPTIONS | {"emptyValue": ""}


def forecast_files(store: Warehouse) -> PartitionedCsvTable:
    folder = store.path("forecast_files")
    return PartitionedCsvTable(
        store.spark, folder, "RUN_DATE", FORECAST_FILE, FORECAST_HEADER, **FILE_OPTIONS
    )


def backtest_files(store: Warehouse) -> PartitionedCsvTable:
    folder = store.path("backtest_report_files")
    return PartitionedCsvTable(
        store.spark,
        folder,
        "Training_Date",
        BACKTEST_FILE,
        BACKTEST_HEADER,
        **FILE_OPTIONS,
    )


def performance_log(store: Warehouse) -> CsvLog:
    options = FILE_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    folder = store.path("performance_log")
    return CsvLog(
        store.spark,
        folder,
        PERFORMANCE_FILE,
        PERFORMANCE_HEADER,
        PERFORMANCE_KEY,
        **options,
    )


def export_forecast_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: dt.date | None = None,
    fresh_run: bool = False,
) -> DataFrame:
    """Export one or all logged runs to ``forecast_files`` and return the rows read back from the files.

    Each run is a separate partition, overwritten on re-export. The log has no lag or moving-average features, so those
    columns are left empty. With ``fresh_run``, forecasts are generated from the saved models and include them.
    """
    price_features = [*DEFAULT_FEATURES.lags, *DEFAULT_FEATURES.averages]
    if fresh_run:
        runs = forecast_with_saved_models(
            spark, data_dir, run_date=run_date, write=False
        )
    else:
        log = read_input(spark, data_dir, "forecast_log")
        null_features = dict.fromkeys(price_features, F.lit(None).cast("double"))
        runs = (
            log.filter(F.col("run_date") == run_date) if run_date else log
        ).withColumns(null_features)
    cleaned_columns = {
        "forecast": finite_or_null("forecast"),
        "model_type": F.upper("model_type"),
    }
    output_rows = runs.withColumns(
        DEFAULT_FEATURES.calendar_columns() | cleaned_columns
    )
    # The CSV reader parses empty strings as null, but these string columns are never null.
    exported = (
        forecast_files(Warehouse(spark, out_dir))
        .replace_partitions(output_rows)
        .fillna("")
    )
    return exported if fresh_run else exported.drop(*price_features)


def export_backtest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_date: dt.date | None = None,
) -> DataFrame:
    """Evaluate backtests for one or all training dates, write ``backtest_report_files`` and return the rows read back.

    Each test day's row repeats its backtest's metrics. Each training date is a partition, overwritten on re-export.
    """
    points = read_input(spark, data_dir, "backtest_points")
    points = (
        points.filter(F.col("training_date") == training_date)
        if training_date
        else points
    ).distinct()
    numeric_columns = {
        "actual": "actual",
        "price": "forecast",
        **{name: name for name in METRICS},
    }
    output_rows = (
        points.join(compute_backtest_metrics(points), list(BACKTEST_KEY), "left")
        .withColumns(
            {name: finite_or_null(source) for name, source in numeric_columns.items()}
        )
        .withColumns({"model": F.col("model_type"), "class": F.lit("Testing")})
        .replace(REPORT_MODEL_NAMES, subset="model")
    )
    return (
        backtest_files(Warehouse(spark, out_dir))
        .replace_partitions(output_rows)
        .fillna("")
    )


def export_performance_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trade_date: dt.date | None = None,
    evaluated_at: dt.datetime | None = None,
) -> DataFrame:
    """Append error metrics for one or all past trade dates to the CSV ``performance_log`` and return the full log.

    Metrics are timestamped at midnight on their trade date. With ``evaluated_at``, ``daily_forecast_evaluation`` output
    is appended instead, with that timestamp truncated to seconds (converted to UTC if timezone-aware). Entries with an
    existing (timestamp, model, stock) key are skipped, so batches can be replayed or arrive out of order.
    """
    if trade_date and evaluated_at:
        raise ValueError("Give either a past day or the time of the daily evaluation")
    store = Warehouse(spark, out_dir)
    if evaluated_at:
        timestamp = (
            evaluated_at.astimezone(dt.UTC) if evaluated_at.tzinfo else evaluated_at
        )
        logged_at = F.lit(f"{timestamp:%Y-%m-%d %H:%M:%S}")
        scores = daily_forecast_evaluation(spark, data_dir, store.folder)
    else:
        forecasts, prices = (
            read_input(spark, data_dir, name) for name in ("forecast_log", "raw_prices")
        )
        if trade_date:
            forecasts, prices = (
                df.filter(F.col("trade_date") == trade_date)
                for df in (forecasts, prices)
            )
        logged_at = F.col("trade_date")
        metric_columns = {
            "mae": F.col("abs_error"),
            "rmse": F.col("abs_error"),
            "mape": F.col("pct_error"),
        }
        scores = compute_daily_errors(
            join_forecasts_to_actuals(forecasts, prices)
        ).withColumns(metric_columns)
    log = performance_log(store)
    entries = scores.select(
        logged_at.cast("timestamp_ntz"), "model_type", "stock", "mae", "rmse", "mape"
    )
    log.append_new(entries.toDF(*log.schema.names))
    return log.read()
