"""DuckDB SQL queries for the expected contents of the exported files when read back."""

from pricepanel.plans.common_sql import calendar
from pricepanel.plans.monitoring_sql import (
    BACKFILL_PERFORMANCE_LOG,
    BACKTEST_ERROR_METRICS,
)

EXPORT_FORECAST_FILES = f"""
SELECT trade_date, stock, {calendar("trade_date")}, if(isfinite(forecast), forecast, NULL) AS forecast,
    upper(model_type) AS model_type, run_date
FROM forecast_log"""

EXPORT_BACKTEST_FILES = f"""
SELECT trade_date, if(isfinite(actual), actual, NULL) AS actual, if(isfinite(forecast), forecast, NULL) AS price,
    mape, mae, wape, rmse,
    CASE model_type WHEN 'XGB' THEN 'XGBRegressor' WHEN 'ET' THEN 'ExtraTreesRegressor' ELSE model_type END AS model,
    stock, training_date, 'Testing' AS class
FROM (SELECT DISTINCT * FROM backtest_points)
LEFT JOIN ({BACKTEST_ERROR_METRICS}) USING (stock, model_type, training_date)"""

EXPORT_PERFORMANCE_LOG = f"""
SELECT trade_date::TIMESTAMP AS logged_at, model_type AS model_name, stock AS ticker_symbol, abs_error AS mae,
    abs_error AS rmse, pct_error AS mape
FROM ({BACKFILL_PERFORMANCE_LOG})"""
