"""DuckDB batch queries that reproduce the final output of the daily close streaming jobs."""

from pricepanel.plans.common_sql import (
    HISTORY,
    IN_LEAF,
    LEAVES,
    LATEST_MODELS,
    PREDICTION,
    PRICES,
    business_days,
    calendar,
)

STREAM_FEATURE_ROWS = f"""WITH {HISTORY}
SELECT stock, trade_date, close_price, close_lag_1, close_lag_2, close_ma_3 FROM history"""

STREAM_NEXT_DAY_FORECAST = f"""WITH RECURSIVE {PRICES}, {LATEST_MODELS}, {LEAVES},
ends AS (SELECT stock, max(trade_date) AS last_date, list(price ORDER BY trade_date DESC) AS newest FROM prices
    GROUP BY stock),
next_days AS (
    SELECT stock, last_date, trade_date, {calendar("trade_date")}, newest[1] AS close_lag_1, newest[2] AS close_lag_2,
        (newest[3] + newest[2] + newest[1]) / 3 AS close_ma_3
    FROM (SELECT *, {business_days("last_date + 1", "last_date + 7")}[1] AS trade_date FROM ends WHERE len(newest) >= 3)
)
SELECT stock, model_type, last_date, trade_date, {PREDICTION} AS forecast
FROM next_days x JOIN models USING (stock) JOIN leaves USING (model_id)
WHERE {IN_LEAF}
GROUP BY ALL"""

STREAM_FORECAST_SCORING = f"""WITH {PRICES}
SELECT forecast_id, stock, upper(model_type) AS model_type, run_date, trade_date, forecast, price AS actual,
    abs(price - forecast) AS abs_error
FROM forecast_log JOIN prices USING (stock, trade_date)
WHERE isfinite(forecast) AND run_date < trade_date"""
