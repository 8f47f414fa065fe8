"""DuckDB SQL equivalents of the feature jobs."""

from pricepanel.plans.common_sql import (
    CLOSES,
    HISTORY,
    REVISED,
    TICKS,
    feature_rows,
    rounded,
)

BUILD_FEATURE_TABLE = f"WITH {HISTORY} SELECT * EXCLUDE (close_lag_3) FROM history"

CONFIGURED_FEATURES = f"""WITH {CLOSES}
SELECT *, lag(close_price, 1) OVER w AS close_lag_1, lag(close_price, 2) OVER w AS close_lag_2,
    lag(close_price, 5) OVER w AS close_lag_5,
    if(count(close_price) OVER five = 5, avg(close_price) OVER five, NULL) AS close_ma_5,
    if(count(close_price) OVER ten = 10, avg(close_price) OVER ten, NULL) AS close_ma_10
FROM (SELECT stock, trade_date, {rounded("close_price", 2)} AS close_price FROM closes)
WINDOW w AS (PARTITION BY stock ORDER BY trade_date),
    five AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), ten AS (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

REFRESH_CHANGED_FEATURES = f"""WITH {REVISED}, {feature_rows("earlier", "closes")}, {feature_rows("later", "revised")}
SELECT stock, trade_date, if(e.stock IS NULL, 'inserted', 'updated') AS outcome,
    l.close_price, l.close_lag_1, l.close_lag_2, l.close_ma_3
FROM later l LEFT JOIN earlier e USING (stock, trade_date)
WHERE [l.close_price, l.close_lag_1, l.close_lag_2, l.close_lag_3]
    IS DISTINCT FROM [e.close_price, e.close_lag_1, e.close_lag_2, e.close_lag_3]"""

TICK_LAG_FEATURES = f"""WITH {TICKS}
SELECT tick_id, stock, quoted_at, price, lag(price, 1) OVER w AS price_lag_1, lag(price, 2) OVER w AS price_lag_2,
    (lag(price, 3) OVER w + price_lag_2 + price_lag_1) / 3 AS price_ma_3
FROM ticks
WINDOW w AS (PARTITION BY stock ORDER BY quoted_at, tick_id)
QUALIFY price_ma_3 IS NOT NULL"""

EXPANDING_FOLDS = f"""WITH {HISTORY},
placed AS (
    SELECT stock, trade_date, row_number() OVER (PARTITION BY stock ORDER BY trade_date) - 1 AS place,
        count(*) OVER (PARTITION BY stock) AS n, unnest([0, 1, 2]) AS fold
    FROM history
)
SELECT stock, fold, trade_date, if(place < n - (3 - fold) * (n // 4), 'train', 'test') AS fold_role
FROM placed
WHERE n >= 4 AND place < n - (2 - fold) * (n // 4)"""

HOLDOUT_SPLIT = f"""WITH {HISTORY}
SELECT stock, trade_date, close_price, row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC) AS rows_from_end,
    if(rows_from_end <= 7, 'test', 'train') AS split_role
FROM history"""
