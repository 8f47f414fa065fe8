"""DuckDB SQL equivalents of the exploration jobs that can be expressed in SQL."""

from pricepanel.plans.common_sql import CLOSES, PRICES, SERIES, business_days

_SPAN = "unnest(if(trade_date > DATE '2020-09-01', ['all', 'recent'], ['all'])) AS span"

DATA_QUALITY_REPORT = """
SELECT grouping(p.stock) = 1 AS is_total, coalesce(p.stock, 'ALL') AS stock, count(DISTINCT p.stock) AS stocks,
    count(*) AS row_count, count(*) - count(DISTINCT (p.stock, trade_date)) AS repeated_rows,
    count(*) FILTER (close_price IS NULL OR isnan(close_price)) AS missing_closes,
    count(*) FILTER (close_price = 0) AS zero_closes, count(*) FILTER (isodow(trade_date) > 5) AS weekend_rows,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM raw_prices p
GROUP BY ROLLUP (p.stock)"""

SERIES_HEAD_TAIL = f"""WITH {CLOSES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY trade_date) AS row_no,
        count(*) OVER (PARTITION BY stock) AS n
    FROM closes
)
SELECT stock, 'head' AS edge, row_no, trade_date, close_price FROM numbered WHERE row_no <= 5
UNION ALL
SELECT stock, 'tail', row_no, trade_date, close_price FROM numbered WHERE row_no > n - 5"""

WEEKDAY_COVERAGE = f"""WITH {SERIES},
spans AS (
    SELECT stock, list(trade_date) AS observed,
        generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY) AS possible,
        unnest(range(7))::INT AS day_of_week
    FROM series GROUP BY stock
)
SELECT stock, day_of_week, dayname(DATE '2024-01-01' + day_of_week) AS day_name,
    len([d FOR d IN possible IF isodow(d) = day_of_week + 1]) AS calendar_days,
    len([d FOR d IN observed IF isodow(d) = day_of_week + 1]) AS observed_days,
    observed_days / nullif(calendar_days, 0) AS coverage
FROM spans"""

OBSERVATION_GAPS = f"""WITH {SERIES},
steps AS (
    SELECT stock, lag(trade_date) OVER (PARTITION BY stock ORDER BY trade_date) AS previous_date,
        trade_date AS next_date
    FROM series
),
skipped AS (SELECT *, unnest({business_days("previous_date + 1", "next_date - 1")}) AS day FROM steps)
SELECT stock, previous_date, next_date, (next_date - previous_date)::INT AS gap_days, count(*)::INT AS missing_weekdays,
    (count(*) FILTER (day IN (SELECT trade_date FROM series)))::INT AS missing_market_days
FROM skipped
GROUP BY stock, previous_date, next_date"""

HORIZON_BUSINESS_DAYS = f"""WITH {SERIES}
SELECT stock, horizon_days, last_date, horizon_days - horizon_days * 2 // 7 AS adjusted_days,
    len({business_days("last_date - horizon_days + 1", "last_date")})::INT AS weekdays,
    len([d FOR d IN observed IF d > last_date - horizon_days])::INT AS observed_days
FROM (
    SELECT stock, max(trade_date) AS last_date, list(trade_date) AS observed, unnest([7, 14, 30]) AS horizon_days
    FROM series GROUP BY stock
)"""

PRICE_SUMMARY_STATS = f"""WITH {SERIES}
SELECT stock, count(*) AS n, avg(close_price) AS mean_close, stddev_samp(close_price) AS std_close,
    min(close_price) AS min_close, quantile_cont(close_price, 0.25) AS q1, median(close_price) AS median_close,
    quantile_cont(close_price, 0.75) AS q3, max(close_price) AS max_close
FROM series
GROUP BY stock"""


def _fences_cte(source_table: str, partition_keys: str) -> str:
    return f"""fenced AS (
    SELECT *, quantile_cont(cents, 0.25) OVER box AS low_quartile, quantile_cont(cents, 0.75) OVER box AS high_quartile,
        2.5 * low_quartile - 1.5 * high_quartile AS low_fence, 2.5 * high_quartile - 1.5 * low_quartile AS high_fence,
        cents BETWEEN low_fence AND high_fence AS inside
    FROM {source_table} WINDOW box AS (PARTITION BY {partition_keys})
)"""


BOX_STATS_BY_CALENDAR = f"""WITH {PRICES},
buckets AS (
    SELECT stock, cents, unnest(['all', 'day_name', 'day_of_month', 'month', 'quarter']) AS dimension,
        unnest(['all', dayname(trade_date), day(trade_date)::TEXT, month(trade_date)::TEXT, quarter(trade_date)::TEXT])
        AS bucket
    FROM prices
),
{_fences_cte("buckets", "stock, dimension, bucket")}
SELECT stock, dimension, bucket, count(*) AS n, low_quartile / 100 AS q1, median(cents) / 100 AS median_close,
    high_quartile / 100 AS q3, least(min(cents) FILTER (inside), low_quartile) / 100 AS whisker_low,
    greatest(max(cents) FILTER (inside), high_quartile) / 100 AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY stock, dimension, bucket, low_quartile, high_quartile"""

PRICE_OUTLIERS = f"""WITH {PRICES}, {_fences_cte("prices", "stock")}
SELECT stock, trade_date, price AS close_price, if(cents < low_fence, 'low', 'high') AS direction,
    if(cents < low_fence, low_fence, high_fence) / 100 AS fence
FROM fenced
WHERE NOT inside"""

PRICE_HISTOGRAM = f"""WITH {PRICES},
bins AS (
    SELECT stock, span, min(cents) AS low, max(cents) - low AS width, list(cents) AS members,
        unnest(range(if(width = 0, 1, 20)))::INT AS bin_no
    FROM (SELECT *, {_SPAN} FROM prices) GROUP BY stock, span
)
SELECT stock, span, bin_no, (low + width * bin_no / 20) / 100 AS bin_low,
    (low + width * (bin_no + 1) / 20) / 100 AS bin_high,
    len([
        c FOR c IN members
        IF 20 * (c - low) >= width * bin_no AND (20 * (c - low) < width * (bin_no + 1) OR bin_no = 19 OR width = 0)
    ]) AS observations
FROM bins"""

NORMALITY_K2 = f"""WITH {SERIES},
centred AS (
    SELECT *, close_price - avg(close_price) OVER (PARTITION BY stock, span) AS d FROM (SELECT *, {_SPAN} FROM series)
),
moments AS (
    SELECT stock, span, count(*)::DOUBLE AS n, avg(d ** 3) / avg(d ** 2) ** 1.5 AS g1,
        avg(d ** 4) / avg(d ** 2) ** 2 AS b2
    FROM centred GROUP BY ALL HAVING n >= 20 AND min(close_price) < max(close_price)
),
shapes AS (
    SELECT *, g1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
        sqrt(2 * (3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 1)) - 1
        AS w2,
        (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))) AS x,
        6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS b1
    FROM moments
),
scaled AS (SELECT *, y / sqrt(2 / (w2 - 1)) AS u, 6 + 8 / b1 * (2 / b1 + sqrt(1 + 4 / b1 ** 2)) AS a FROM shapes)
SELECT stock, span, n::BIGINT AS n, g1 AS skewness, b2 - 3 AS excess_kurtosis,
    ln(u + sqrt(u * u + 1)) ** 2 / ln(sqrt(w2))
        + (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) ** 2 * 9 * a / 2 AS k2,
    exp(-k2 / 2) AS p_value
FROM scaled"""

FIRST_DIFFERENCE = f"""WITH {CLOSES}
SELECT stock, trade_date, lag(trade_date) OVER w AS previous_date, close_price - lag(close_price) OVER w AS difference
FROM closes
WINDOW w AS (PARTITION BY stock ORDER BY trade_date)
QUALIFY difference IS NOT NULL"""

SEASONAL_DECOMPOSITION = f"""WITH {SERIES},
trended AS (
    SELECT stock, trade_date, close_price AS observed, (row_number() OVER w - 1) % 12 AS phase,
        (sum(close_price) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
            - lag(close_price, 6) OVER w / 2 - lead(close_price, 6) OVER w / 2) / 12 AS trend
    FROM series WINDOW w AS (PARTITION BY stock ORDER BY trade_date) QUALIFY count(*) OVER (PARTITION BY stock) >= 24
),
effects AS (
    SELECT stock, phase, avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY stock) AS effect
    FROM trended GROUP BY stock, phase
)
SELECT stock, trade_date, observed, trend, if(abs(effect) < 1e-9, 0, effect) AS seasonal,
    if(abs(observed - trend - effect) < 1e-9, 0, observed - trend - effect) AS residual
FROM trended JOIN effects USING (stock, phase)"""

AUTOCORRELATION = f"""WITH {SERIES},
centred AS (
    SELECT stock, row_number() OVER (w ORDER BY trade_date) AS place, count(*) OVER w AS n,
        close_price - avg(close_price) OVER w AS d, var_pop(close_price) OVER w * n AS squares
    FROM series WINDOW w AS (PARTITION BY stock) QUALIFY min(close_price) OVER w < max(close_price) OVER w
),
lags AS (
    SELECT a.stock, lag_rows, a.n, sum(a.d * b.d) / any_value(a.squares) AS acf
    FROM (SELECT *, unnest(range(1, 32))::INT AS lag_rows FROM centred) a
    JOIN centred b ON b.stock = a.stock AND b.place = a.place + lag_rows
    GROUP BY ALL
)
SELECT stock, lag_rows, acf,
    1.96 * sqrt((1 + 2 * (sum(acf ** 2) OVER (PARTITION BY stock ORDER BY lag_rows) - acf ** 2)) / n) AS band
FROM lags"""
