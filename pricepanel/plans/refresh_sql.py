"""DuckDB SQL equivalent of the daily update, built by chaining the queries for its stages."""

from pricepanel.plans.common_sql import rounded
from pricepanel.plans.forecasts_sql import (
    FORECAST_WITH_SAVED_MODELS,
    PUBLISH_CURRENT_FORECASTS,
)
from pricepanel.plans.ingestion_sql import MERGE_PRICE_REVISIONS

DAILY_UPDATE = f"""WITH merged AS MATERIALIZED ({MERGE_PRICE_REVISIONS}),
new_run AS MATERIALIZED (WITH raw_prices AS (FROM merged) FROM ({FORECAST_WITH_SAVED_MODELS})),
whole_log AS (
    FROM forecast_log WHERE run_date IS DISTINCT FROM (SELECT max(trade_date) FROM merged)
    UNION ALL BY NAME
    SELECT trade_date, stock, forecast, model_type, run_date FROM new_run
),
published AS (WITH forecast_log AS (FROM whole_log) FROM ({PUBLISH_CURRENT_FORECASTS}))
SELECT stock, model_type, trade_date, forecast, run_date, forecast_id IS NULL AS is_new,
    if(isfinite(close_price), {rounded("close_price", 2)}, NULL) AS actual,
    if(run_date < trade_date, {rounded("abs(actual - forecast)", 3)}, NULL) AS abs_error
FROM published LEFT JOIN merged USING (stock, trade_date)"""
