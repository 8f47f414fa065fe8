"""DuckDB SQL equivalents of the ingestion jobs."""

from pricepanel.plans.common_sql import REVISED, SERIES, TICKS, WATCHED
from pricepanel.sources.csv_files import (
    BACKTEST_NUMERIC_FIELDS,
    FORECAST_NUMERIC_FIELDS,
)

INGEST_DAILY_PRICES = f"""WITH {TICKS}
SELECT trade_date, stock, last(price ORDER BY quoted_at, tick_id) AS close_price
FROM ticks
WHERE {WATCHED} AND trade_date > (SELECT max(quoted_at + to_minutes(utc_offset_minutes))::DATE - 3600 FROM price_ticks)
GROUP BY ALL"""

INTRADAY_BARS = f"""WITH {TICKS}
SELECT stock, interval_minutes, time_bucket(to_minutes(interval_minutes), local_time) AS bar_start,
    last(price ORDER BY quoted_at, tick_id) AS close_price, count(*) AS ticks
FROM (SELECT *, unnest([5, 60]) AS interval_minutes FROM ticks)
GROUP BY ALL"""

CALENDAR_PERIOD_BARS = f"""WITH {SERIES}
SELECT stock, bar_interval, date_trunc(unit, trade_date)::DATE AS period_start, max(trade_date) AS close_date,
    arg_max(close_price, trade_date) AS close_price, count(*) AS observations
FROM (SELECT *, unnest(['1wk', '1mo', '3mo']) AS bar_interval, unnest(['week', 'month', 'quarter']) AS unit FROM series)
GROUP BY ALL"""

MERGE_PRICE_REVISIONS = f"WITH {REVISED} SELECT * FROM revised"

APPEND_FEEDBACK_LOG = (
    "SELECT sent_at, feedback FROM feedback_notes WHERE feedback <> ''"
)


def _csv_lines_cte(source: str) -> str:
    return rf"""files AS (SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS texts FROM {source}),
lines AS (
    SELECT file_id, line_no::INT AS line_no, [lower(trim(name, ' ')) FOR name IN string_split(first_line, ',')]
        AS header,
        [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
    FROM (SELECT file_id, texts[1] AS first_line, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM files)
    WHERE line_no > 1 AND line <> ''
)"""


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def _parse_number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE))
        THEN try_cast({text} AS DOUBLE) END"""


LOAD_PRICE_FILES = f"""WITH {_csv_lines_cte("csv_files WHERE folder = 'raw'")},
checked AS (
    SELECT file_id, line_no, left({_field("date")}, 10) AS day_text, {_parse_date("day_text")} AS trade_date,
        {_field("stock")} AS stock, {_parse_number(_field("close"))} AS close_price,
        CASE WHEN NOT list_has_all(header, ['date', 'stock', 'close']) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'bad_fields'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN stock = '' THEN 'bad_stock'
            WHEN close_price IS NULL AND lower({_field("close")}) NOT IN ('', 'nan') THEN 'bad_close'
            ELSE 'ok' END AS status
    FROM lines
)
SELECT file_id, line_no, status, if(status = 'ok', trade_date, NULL) AS trade_date,
    if(status = 'ok', stock, NULL) AS stock,
    if(status = 'ok', close_price, NULL) AS close_price
FROM checked"""

LOAD_FORECAST_FILES = f"""WITH {_csv_lines_cte("csv_files WHERE folder = 'output'")}
SELECT file_id, line_no, {_parse_date(_field("date"))} AS trade_date, {_field("stock")} AS stock,
    {", ".join(f"{_parse_number(_field(name))} AS {name}" for name in FORECAST_NUMERIC_FIELDS)},
    upper(nullif({_field("model_type")}, '')) AS model_type, {_parse_date(_field("run_date"))} AS run_date
FROM lines
WHERE len(fields) = len(header) AND trade_date IS NOT NULL AND stock <> ''"""


_HAS_INVALID_NUMBER = " OR ".join(
    f"{_parse_number(_field(name))} IS NULL AND lower({_field(name)}) NOT IN ('', 'nan', 'inf', '-inf')"
    for name in BACKTEST_NUMERIC_FIELDS
)

LOAD_BACKTEST_FILES = f"""WITH {_csv_lines_cte("backtest_files")},
checked AS (
    SELECT file_id, line_no, {_parse_date(f"left({_field('date')}, 10)")} AS trade_date, {_field("stock")} AS stock,
        CASE upper({_field("model")}) WHEN 'XGBREGRESSOR' THEN 'XGB' WHEN 'EXTRATREESREGRESSOR' THEN 'ET'
            WHEN '' THEN NULL ELSE upper({_field("model")}) END AS model_type,
        {_parse_date(f"left({_field('training_date')}, 10)")} AS training_date,
        {", ".join(f"{_parse_number(_field(name))} AS {name}" for name in BACKTEST_NUMERIC_FIELDS)},
        nullif({_field("class")}, '') AS class,
        CASE WHEN NOT list_has_all(header, ['date', 'stock', 'training_date', 'actual', 'price']) THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'bad_fields'
            WHEN trade_date IS NULL OR training_date IS NULL THEN 'bad_date'
            WHEN stock = '' THEN 'bad_stock'
            WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
            ELSE 'ok' END AS status
    FROM lines
)
FROM (SELECT file_id, line_no, status FROM checked)
LEFT JOIN (FROM checked WHERE status = 'ok') USING (file_id, line_no, status)"""
