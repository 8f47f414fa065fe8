"""DuckDB reference queries that compute the quote streams' final tables from the full feed."""

from pricepanel.plans.common_sql import TICKS, WATCHED, signals

_CLOSING_TICKS = f"""{TICKS},
closing AS (
    SELECT *, round_even(price * 100, 0)::BIGINT AS cents FROM ticks
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY quoted_at DESC, tick_id DESC) = 1
)"""

STREAM_DAILY_CLOSES = f"""WITH {_CLOSING_TICKS}
SELECT stock, trade_date, price AS close_price, quoted_at, tick_id FROM closing WHERE {WATCHED}"""

STREAM_CROSSOVER_SIGNALS = f"""WITH {_CLOSING_TICKS}, {signals("closing")}
SELECT stock, trade_date, action, cents / 100 AS price FROM signals"""

STREAM_HOURLY_BARS = f"""WITH {TICKS}
SELECT stock, date_trunc('hour', quoted_at) AS hour_start, last(price ORDER BY quoted_at, tick_id) AS close_price,
    count(*) AS ticks
FROM ticks
WHERE published_at <= quoted_at + INTERVAL 1 HOUR
GROUP BY ALL"""

STREAM_FEED_QUALITY = """
SELECT published_at::DATE AS published_date, count(*) AS deliveries, count(DISTINCT tick_id) AS ticks,
    count(DISTINCT tick_id) FILTER (price IS NULL OR isnan(price)) AS missing_prices,
    count(DISTINCT tick_id) FILTER (price = 0) AS zero_prices,
    count(DISTINCT tick_id) FILTER (published_at > quoted_at + INTERVAL 1 HOUR) AS late_ticks
FROM price_ticks
GROUP BY ALL"""
