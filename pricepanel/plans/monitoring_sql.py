"""DuckDB SQL equivalents of the monitoring jobs."""

from pricepanel.plans.common_sql import (
    FORECASTS_AHEAD,
    HISTORY,
    ABSOLUTE_PERCENTAGE_ERROR,
    POINTS,
    PRICES,
    business_days,
    rounded,
)

MATCHED_FORECASTS = f"""{PRICES}, {FORECASTS_AHEAD},
pairs AS (
    SELECT f.*, price AS actual, abs(actual - forecast) AS miss, {ABSOLUTE_PERCENTAGE_ERROR} AS share
    FROM forecasts f JOIN prices USING (stock, trade_date)
)"""

_LATEST_MATCHED_FORECASTS = f"""{MATCHED_FORECASTS},
latest_pairs AS (SELECT * FROM pairs QUALIFY run_date = max(run_date) OVER (PARTITION BY stock, model_type,
    trade_date))"""

DAILY_FORECAST_EVALUATION = f"""WITH {HISTORY},
due AS (
    SELECT stock, upper(model_type) AS model_type, trade_date AS price_date, run_date,
        arg_min(forecast, forecast_id) AS forecast
    FROM forecast_log
    WHERE isfinite(forecast) AND run_date = (SELECT max(run_date) FROM forecast_log)
        AND trade_date = (SELECT max(trade_date) FROM history)
    GROUP BY ALL
),
ends AS (SELECT stock, max(trade_date) AS actual_date, arg_max(close_price, trade_date) AS actual FROM history
    GROUP BY stock)
SELECT stock, model_type, price_date, run_date, actual_date, actual, forecast,
    {rounded("abs(actual - forecast)", 3)} AS mae,
    mae AS rmse, {rounded(ABSOLUTE_PERCENTAGE_ERROR, 3)} AS mape
FROM due JOIN ends USING (stock)
WHERE model_type IN ('XGB', 'ET')"""

MISSING_FORECASTS = f"""WITH {HISTORY},
expected AS (
    SELECT DISTINCT stock, unnest(['XGB', 'ET']) AS model_type, (SELECT max(run_date) FROM forecast_log) AS run_date,
        (SELECT max(trade_date) FROM history) AS price_date
    FROM forecast_log
)
SELECT e.*, CASE WHEN count(l.stock) = 0 THEN 'not_in_run'
    WHEN bool_and(trade_date <> price_date) THEN 'date_not_covered' ELSE 'no_value' END AS reason
FROM expected e LEFT JOIN forecast_log l ON l.stock = e.stock AND upper(l.model_type) = e.model_type
    AND l.run_date = e.run_date
WHERE e.run_date IS NOT NULL AND price_date IS NOT NULL
GROUP BY e.stock, e.model_type, e.run_date, price_date
HAVING count(*) FILTER (trade_date = price_date AND isfinite(forecast)) = 0"""

BACKFILL_PERFORMANCE_LOG = f"""WITH {_LATEST_MATCHED_FORECASTS}
SELECT stock, model_type, trade_date, run_date, actual, forecast, {rounded("miss", 3)} AS abs_error,
    {rounded("share", 3)} AS pct_error
FROM latest_pairs"""

FORECAST_ERROR_BY_LEAD = f"""WITH {MATCHED_FORECASTS}
SELECT model_type, len({business_days("run_date + 1", "trade_date")})::INT AS lead_days, count(*) AS pairs,
    count(DISTINCT stock) AS stocks, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(share) AS mape,
    sum(miss) / nullif(sum(actual), 0) AS wape
FROM pairs
WHERE actual <> 0
GROUP BY ALL"""

MODEL_LEADERBOARD = f"""WITH {MATCHED_FORECASTS}
SELECT stock, count(*) AS contests, {rounded("avg(x.share)", 4)} AS xgb_mape, {rounded("avg(e.share)", 4)} AS et_mape,
    count(*) FILTER (x.miss < e.miss) AS xgb_wins, count(*) FILTER (e.miss < x.miss) AS et_wins,
    CASE sign(xgb_mape - et_mape) WHEN -1 THEN 'XGB' WHEN 1 THEN 'ET' ELSE 'TIE' END AS best_model
FROM pairs x JOIN pairs e USING (stock, run_date, trade_date)
WHERE x.model_type = 'XGB' AND e.model_type = 'ET' AND x.actual <> 0
GROUP BY stock"""

ROLLING_ACCURACY_ALERTS = f"""WITH {_LATEST_MATCHED_FORECASTS},
rolling AS (
    SELECT stock, model_type, trade_date, avg(share) OVER w AS mean FROM latest_pairs WHERE actual <> 0
    WINDOW w AS (PARTITION BY stock, model_type ORDER BY trade_date ROWS 4 PRECEDING) QUALIFY count(*) OVER w = 5
)
SELECT *, breach AND lag(breach) OVER (PARTITION BY stock, model_type ORDER BY trade_date) IS NOT TRUE AS new_alert
FROM (SELECT * EXCLUDE (mean), {rounded("mean", 4)} AS rolling_mape, rolling_mape >= 0.03 AS breach FROM rolling)"""

FORECAST_RANGE_SUMMARY = f"""
SELECT stock, model_type, run_date, count(*) AS forecast_days, {rounded("min(forecast)", 2)} AS min_price,
    {rounded("max(forecast)", 2)} AS max_price, {rounded("max(forecast) - min(forecast)", 2)} AS amplitude,
    100 * {rounded("(max(forecast) - min(forecast)) / nullif(min(forecast), 0)", 4)} AS amplitude_pct
FROM (
    SELECT stock, upper(model_type) AS model_type, run_date, trade_date, arg_min(forecast, forecast_id) AS forecast
    FROM forecast_log WHERE isfinite(forecast) AND run_date IS NOT NULL GROUP BY ALL
)
GROUP BY ALL"""

BACKTEST_ERROR_METRICS = f"""WITH {POINTS}
SELECT stock, model_type, training_date, count(*) AS points, {rounded(f"avg({ABSOLUTE_PERCENTAGE_ERROR})", 4)} AS mape,
    {rounded("avg(miss ORDER BY trade_date)", 2)} AS mae, {rounded("sqrt(avg(miss * miss))", 2)} AS rmse,
    {rounded("sum(miss) / nullif(sum(actual), 0)", 2)} AS wape
FROM (SELECT *, abs(actual - forecast) AS miss FROM points)
GROUP BY ALL"""
