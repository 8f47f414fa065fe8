"""DuckDB SQL equivalents of the forecasting jobs."""

from pricepanel.plans.common_sql import (
    HISTORY,
    IN_LEAF,
    LEAVES,
    LATEST_MODELS,
    PREDICTION,
    business_days,
    calendar,
)

_ORIGINS = f"""{HISTORY},
origins AS MATERIALIZED (
    SELECT stock, newest[1] AS lag_1, newest[2] AS lag_2, newest[3] AS lag_3,
        {business_days("last_date + 1", "last_date + 8")} AS dates
    FROM (SELECT stock, max(trade_date) AS last_date, list(close_price ORDER BY trade_date DESC) AS newest FROM history
        GROUP BY stock)
    WHERE len(newest) >= 3
)"""

# Step 0 seeds the recursion with the last close in the forecast column.
_STEPS = f"""steps AS (
    SELECT stock, model_id, dates, 0 AS step, lag_2 AS close_lag_1, lag_3 AS close_lag_2, 0::DOUBLE AS close_ma_3,
        lag_1 AS forecast
    FROM origins JOIN models USING (stock)
    UNION ALL
    SELECT stock, model_id, dates, step, close_lag_1, close_lag_2, close_ma_3, {PREDICTION}
    FROM (
        SELECT stock, model_id, dates, s.step + 1 AS step, {calendar("dates[s.step + 1]")},
            s.forecast AS close_lag_1, s.close_lag_1 AS close_lag_2,
            if(s.step = 0, s.close_lag_2 + s.close_lag_1 + s.forecast, s.close_lag_1 + 2 * s.forecast) / 3 AS close_ma_3
        FROM steps s WHERE s.step < len(dates)
    ) x JOIN leaves USING (model_id)
    WHERE {IN_LEAF}
    GROUP BY ALL
)"""

FUTURE_FEATURE_FRAME = f"""WITH {_ORIGINS}
SELECT trade_date, stock, step, {calendar("trade_date")}, if(step = 1, lag_1, NULL) AS close_lag_1,
    if(step = 1, lag_2, NULL) AS close_lag_2, if(step = 1, (lag_3 + lag_2 + lag_1) / 3, NULL) AS close_ma_3
FROM (SELECT *, unnest(dates) AS trade_date, generate_subscripts(dates, 1)::INT AS step FROM origins)"""

BASELINE_FORECASTS = f"""WITH RECURSIVE {_ORIGINS},
steps AS (
    SELECT *, unnest(['plain', 'doubled']) AS ma_mode, 0 AS step, 0::DOUBLE AS mean
    FROM (SELECT *, unnest(['NAIVE', 'MA3', 'LINEAR']) AS predictor FROM origins)
    UNION ALL
    SELECT stock, CASE predictor WHEN 'NAIVE' THEN lag_1 WHEN 'MA3' THEN m ELSE 0.5 * lag_1 + 0.3 * lag_2 + 0.2 * m END,
        lag_1, lag_2, dates, predictor, ma_mode, step + 1, m
    FROM (SELECT *, (if(ma_mode = 'doubled' AND step > 0, lag_1, lag_3) + lag_2 + lag_1) / 3 AS m FROM steps)
    WHERE step < len(dates)
)
SELECT stock, predictor, ma_mode, dates[step] AS trade_date, step, mean AS close_ma_3, lag_1 AS forecast
FROM steps
WHERE step > 0"""

FORECAST_WITH_SAVED_MODELS = f"""WITH RECURSIVE {_ORIGINS}, {LATEST_MODELS}, {LEAVES}, {_STEPS}
SELECT dates[step] AS trade_date, stock, step, {calendar("dates[step]")}, close_lag_1, close_lag_2, close_ma_3,
    forecast,
    model_type, (SELECT max(trade_date) FROM raw_prices) AS run_date
FROM steps JOIN models USING (stock, model_id)
WHERE step > 0"""

FORECAST_WITH_PRODUCTION_MODELS = f"""WITH RECURSIVE {_ORIGINS},
models AS (
    SELECT stock, version_no, model_id FROM model_versions WHERE registry = 'inference' AND current_stage = 'Production'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY stock)
),
{LEAVES}, {_STEPS}
SELECT dates[step] AS trade_date, stock, version_no, forecast FROM steps JOIN models USING (stock, model_id)
WHERE step > 0"""

PUBLISH_CURRENT_FORECASTS = """
SELECT stock, model_type, trade_date, forecast, run_date, forecast_id, count(DISTINCT [run_date]) OVER w AS runs
FROM (SELECT * REPLACE (upper(model_type) AS model_type) FROM forecast_log WHERE isfinite(forecast))
WINDOW w AS (PARTITION BY stock, model_type, trade_date)
QUALIFY row_number() OVER (w ORDER BY run_date DESC NULLS LAST, forecast_id) = 1"""
