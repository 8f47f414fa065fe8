"""DuckDB reference queries for the feature table and forecast inputs of the default configuration."""

from pricepanel.plans.common_sql import CLOSES, business_days, rounded

EXPORT_FEATURE_TABLE = f"""WITH {CLOSES}
SELECT trade_date, stock, close_price, (isodow(trade_date) - 1)::INT AS day_of_week, month(trade_date)::INT AS month,
    lag(close_price, 1) OVER w AS close_lag_1, lag(close_price, 5) OVER w AS close_lag_5,
    avg(close_price) OVER ten AS close_ma_10
FROM (SELECT stock, trade_date, {rounded("close_price", 2)} AS close_price FROM closes)
WINDOW w AS (PARTITION BY stock ORDER BY trade_date), ten AS (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY close_price IS NOT NULL AND count(close_price) OVER ten = 10"""

FORECAST_DAYS = f"""
SELECT stock, model_type, unnest(dates) AS trade_date, generate_subscripts(dates, 1)::INT AS step, train_rows,
    last_close
FROM (
    SELECT *, unnest(['XGB', 'ET']) AS model_type, {business_days("last_date + 1", "last_date + 14")} AS dates
    FROM (
        SELECT stock, count(*) AS train_rows, max(trade_date) AS last_date,
            arg_max(close_price, trade_date) AS last_close
        FROM ({EXPORT_FEATURE_TABLE}) GROUP BY stock HAVING train_rows >= 10
    )
)"""
