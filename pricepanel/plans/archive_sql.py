"""DuckDB reference queries for the archive manifest and for scoring forecasts against the archive."""

from pricepanel.plans.common_sql import HISTORY
from pricepanel.plans.monitoring_sql import BACKFILL_PERFORMANCE_LOG

_MONTH = "date_trunc('month', trade_date)::DATE AS month_start"

ARCHIVE_PRICE_HISTORY = f"""WITH {HISTORY}
SELECT * REPLACE (coalesce(feature_rows, 0) AS feature_rows)
FROM (SELECT {_MONTH}, count(*) AS received_rows FROM raw_prices GROUP BY 1)
JOIN (
    SELECT {_MONTH}, count(*) AS price_rows, count(DISTINCT stock) AS stocks, count(DISTINCT trade_date) AS trade_dates,
        count(*) - count(close_price) AS missing_closes, count(*) FILTER (close_price = 0) AS zero_closes,
        min(close_price) AS min_close, max(close_price) AS max_close
    FROM closes GROUP BY 1
) USING (month_start)
LEFT JOIN (SELECT {_MONTH}, count(*) AS feature_rows FROM history GROUP BY 1) USING (month_start)"""

SCORE_ARCHIVED_DAYS = BACKFILL_PERFORMANCE_LOG
