"""DuckDB SQL equivalents of the pooled jobs, limited to columns that do not depend on a fitted model."""

from pricepanel.plans.common_sql import HISTORY, REVISED, business_days, feature_rows

SERVED_DAYS = f"""WITH {REVISED},
{feature_rows("trained", "closes")},
{feature_rows("history", "revised")},
origins AS (
    SELECT stock, max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close
    FROM history GROUP BY stock HAVING count(*) >= 3
)
SELECT stock, model_type, unnest(dates) AS trade_date, generate_subscripts(dates, 1)::INT AS step,
    stock NOT IN (SELECT stock FROM trained) AS is_unseen, last_close
FROM (SELECT *, unnest(['XGB', 'ET']) AS model_type, {business_days("last_date + 1", "last_date + 8")} AS dates
    FROM origins)
WHERE EXISTS (FROM trained)"""

DATE_FOLDS = f"""WITH {HISTORY},
dates AS (
    SELECT trade_date,
        2 - (row_number() OVER (ORDER BY trade_date DESC) - 1) // nullif(count(*) OVER () // 4, 0) AS fold
    FROM history GROUP BY trade_date
),
folds AS (
    SELECT fold::INT AS fold, min(trade_date) AS test_start, max(trade_date) AS test_end, count(*) AS test_rows,
        avg(abs(close_price - close_lag_1)) AS naive_mae
    FROM history JOIN dates USING (trade_date) WHERE fold >= 0 GROUP BY fold
)
SELECT candidate_id, fold, upper(model_type) AS model_type, test_start, test_end,
    (SELECT count(*) FROM history WHERE trade_date < test_start) AS train_rows, test_rows, naive_mae
FROM param_grid, folds"""

NAIVE_ERRORS = f"""WITH {HISTORY}
SELECT if(age <= 5, 'test_rmse', 'train_rmse') AS measure, count(*) AS scored_rows,
    sqrt(avg((close_price - close_lag_1) ** 2)) AS naive_rmse
FROM (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC) AS age
    FROM history QUALIFY count(*) OVER (PARTITION BY stock) >= 8
)
GROUP BY measure"""
