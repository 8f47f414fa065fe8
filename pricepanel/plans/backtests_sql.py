"""DuckDB reference query for the walk-forward backtest of the baseline predictors."""

from pricepanel.plans.common_sql import PRICES

WALK_FORWARD_BASELINES = f"""WITH RECURSIVE {PRICES},
origins AS (
    SELECT stock, list(price) OVER (PARTITION BY stock ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND 5 FOLLOWING)
        AS around
    FROM prices QUALIFY len(around) = 8
),
steps AS (
    SELECT stock, around, unnest(['NAIVE', 'MA3', 'LINEAR']) AS predictor, 0 AS step,
        around[3] AS lag_1, around[2] AS lag_2, around[1] AS lag_3
    FROM origins
    UNION ALL
    SELECT stock, around, predictor, step + 1,
        CASE predictor WHEN 'NAIVE' THEN lag_1 WHEN 'MA3' THEN mean
        ELSE 0.5 * lag_1 + 0.3 * lag_2 + 0.2 * mean END, lag_1, lag_2
    FROM (SELECT *, (lag_3 + lag_2 + lag_1) / 3 AS mean FROM steps) WHERE step < 5
),
misses AS (
    SELECT *, around[3 + step] AS actual, if(abs(actual - lag_1) < 1e-9, 0, abs(actual - lag_1)) AS miss FROM steps
    WHERE step > 0
)
SELECT stock, predictor, step, count(*) AS origins, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
    sum(miss) / nullif(sum(actual), 0) AS wape
FROM misses
GROUP BY ALL"""
