"""DuckDB SQL equivalents of the trading jobs."""

from pricepanel.plans.common_sql import FORECASTS_AHEAD, HISTORY, PRICES, TICKS, signals
from pricepanel.plans.monitoring_sql import (
    BACKTEST_ERROR_METRICS,
    FORECAST_RANGE_SUMMARY,
)


def _moving_average(window_length: int, partition_keys: str) -> str:
    window_spec = f"(PARTITION BY {partition_keys} ORDER BY trade_date ROWS {window_length - 1} PRECEDING)"
    return f"if(count(*) OVER {window_spec} = {window_length}, avg(price) OVER {window_spec}, NULL) AS sma_{window_length}"


def _crossovers_cte(source: str, partition_keys: str) -> str:
    """Build the ``crossings`` CTE: ``source`` with unrounded moving averages and ``signal`` (+1 buy, -1 sell)."""
    return f"""averaged AS (
    SELECT *, {_moving_average(3, partition_keys)}, {_moving_average(15, partition_keys)}, if(abs(sma_3 - sma_15) > 1e-9, sign(sma_3 - sma_15), NULL) AS side
    FROM {source}
),
crossings AS (
    SELECT *, nullif(side, last_value(side IGNORE NULLS) OVER earlier) AS signal FROM averaged
    WINDOW earlier AS (PARTITION BY {partition_keys} ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


def _trades_cte(partition_keys: str) -> str:
    return f"""ends AS (SELECT stock, max(trade_date) AS last_date, arg_max(cents, trade_date) AS last_cents
        FROM prices GROUP BY stock),
trades AS (
    SELECT *, lead(trade_date, 1, last_date) OVER w AS exit_date, lead(cents, 1, last_cents) OVER w AS exit_cents,
        lead(cents) OVER w IS NULL AS is_open
    FROM signals JOIN ends USING (stock) WINDOW w AS (PARTITION BY {partition_keys} ORDER BY trade_date) QUALIFY side > 0
)"""


CROSSOVER_SIGNALS = f"""WITH {PRICES}, {signals("prices")}
SELECT stock, trade_date, price, {_moving_average(3, "stock")}, {_moving_average(15, "stock")},
    if(side > 0, price, NULL) AS buy_price, if(side < 0, price, NULL) AS sell_price
FROM prices LEFT JOIN (SELECT stock, trade_date, side FROM signals) USING (stock, trade_date)"""

INTRADAY_CROSSOVER_SIGNALS = f"""WITH {TICKS},
bars AS (
    SELECT stock, date_trunc('minute', quoted_at) AS bar_start,
        round_even(last(price ORDER BY quoted_at, tick_id) * 100, 0)::BIGINT AS cents
    FROM ticks GROUP BY ALL
),
{signals("bars", order="bar_start")}
SELECT stock, bar_start, action, cents / 100 AS price FROM signals"""

CROSSOVER_TRADING_PROFIT = f"""WITH {PRICES}, {signals("prices")},
books AS (
    SELECT stock, count(*) FILTER (side > 0) AS buys, count(*) FILTER (side < 0) AS sells,
        coalesce(arg_max(side, trade_date) FILTER (side IS NOT NULL) > 0, false) AS holding,
        coalesce(-sum(side * cents), 0) AS cash, arg_min(cents, trade_date) AS first_cents,
        if(holding, cash + arg_max(cents, trade_date), round_even(cash / 100, 0) * 100) AS gained
    FROM prices LEFT JOIN (SELECT stock, trade_date, side FROM signals) USING (stock, trade_date) GROUP BY stock
)
SELECT stock, buys, sells, holding, gained / 100 AS profit,
    round_even(1000 * gained / nullif(first_cents, 0), 0) / 10 AS return_pct,
        if(holding, gained, return_pct) AS reported_pct
FROM books"""

ROUND_TRIP_TRADES = f"""WITH {PRICES}, {signals("prices")}, {_trades_cte("stock")}
SELECT stock, trade_date AS buy_date, price AS buy_price, exit_date, exit_cents / 100 AS exit_price, is_open,
    (exit_cents - cents) / 100 AS gain, (exit_date - trade_date)::INT AS days_held
FROM trades"""

_STRATEGY_KEY = "stock, short_rows, long_rows"

CROSSOVER_WINDOW_SWEEP = f"""WITH {PRICES},
tried AS (SELECT *, unnest([15, 30, 60]) AS long_rows FROM (SELECT *, unnest([3, 5, 10]) AS short_rows FROM prices)),
{signals("tried", keys=_STRATEGY_KEY, short="short_rows", long="long_rows")}, {_trades_cte(_STRATEGY_KEY)}
SELECT {_STRATEGY_KEY}, count(cents) AS trades, coalesce(sum(exit_cents - cents), 0) / 100 AS gain,
    row_number() OVER (PARTITION BY stock ORDER BY gain DESC, short_rows, long_rows)::INT AS place
FROM (SELECT DISTINCT {_STRATEGY_KEY} FROM tried) LEFT JOIN trades USING ({_STRATEGY_KEY})
GROUP BY {_STRATEGY_KEY}"""

FORECAST_RECOMMENDATIONS = f"""WITH {PRICES}, {FORECASTS_AHEAD},
continued AS (
    SELECT r.*, trade_date, price
    FROM (SELECT DISTINCT stock, model_type, run_date FROM forecasts) r JOIN prices p
        ON p.stock = r.stock AND trade_date <= run_date
    UNION ALL
    SELECT * FROM forecasts
),
{_crossovers_cte("continued", "stock, model_type, run_date")}
SELECT stock, model_type, run_date, CASE signal WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' ELSE 'HOLD' END AS advice,
    if(signal IS NULL, NULL, trade_date) AS advice_date, if(signal IS NULL, NULL, price) AS advice_price
FROM crossings
WHERE trade_date > run_date
QUALIFY row_number() OVER (PARTITION BY stock, model_type, run_date ORDER BY signal IS NULL, trade_date) = 1"""

_RUN_KEY = "stock, model_type, run_date"

SCORE_RECOMMENDATIONS = f"""WITH {PRICES}, {FORECASTS_AHEAD},
spans AS (SELECT {_RUN_KEY}, max(trade_date) AS last_day FROM forecasts GROUP BY ALL),
advised AS (FROM ({FORECAST_RECOMMENDATIONS}) JOIN spans USING ({_RUN_KEY})),
real AS (FROM advised JOIN prices USING (stock) WHERE trade_date <= last_day),
{_crossovers_cte("real", _RUN_KEY)},
outcomes AS (
    SELECT {_RUN_KEY}, count(*) AS real_days, min(trade_date) FILTER (signal IS NOT NULL) AS signal_date,
        arg_min(signal, trade_date) FILTER (signal IS NOT NULL) AS signal,
        (arg_max(cents, trade_date) - arg_min(cents, trade_date) FILTER (trade_date >= advice_date)) / 100 AS rise
    FROM crossings WHERE trade_date > run_date GROUP BY ALL
)
SELECT {_RUN_KEY}, advice, advice_date, coalesce(outcomes.real_days, 0) AS real_days,
    outcomes.real_days IS NOT NULL AND last_date >= last_day AS is_settled,
    if(is_settled, CASE signal WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' ELSE 'HOLD' END, NULL) AS true_advice,
    if(is_settled, signal_date, NULL) AS true_date, advice = true_advice AS is_hit,
    if(is_settled, if(advice = 'BUY', rise, -rise), NULL) AS gain
FROM advised
LEFT JOIN outcomes USING ({_RUN_KEY})
LEFT JOIN (SELECT stock, max(trade_date) AS last_date FROM prices GROUP BY stock) USING (stock)"""


def _parse_window_length(column: str, default: int) -> str:
    trimmed = f"trim(coalesce({column}, '{default}'), ' ')"
    return f"if(regexp_full_match({trimmed}, '[0-9]{{1,9}}'), nullif(try_cast({trimmed} AS INT), 0), NULL)"


VALIDATE_CHART_REQUESTS = f"""
SELECT * EXCLUDE (model_type),
    CASE WHEN model_type NOT IN ('xgb', 'et') THEN 'bad_model_type'
        WHEN short_rows IS NULL OR long_rows IS NULL THEN 'bad_window'
        WHEN long_rows < short_rows THEN 'window_order'
        WHEN stock IN (SELECT stock FROM raw_prices) THEN 'ok'
        ELSE 'unknown_stock' END AS status
FROM (
    SELECT DISTINCT request_id, upper(symbol) || '.SA' AS stock, {_parse_window_length("short_window", 3)} AS short_rows,
        {_parse_window_length("long_window", 15)} AS long_rows, coalesce(start_date, requested_at::DATE - 14) AS start_date,
        model_type
    FROM chart_requests
)"""

SIGNALS_FOR_REQUESTS = f"""WITH {PRICES},
asked AS (SELECT * FROM ({VALIDATE_CHART_REQUESTS}) JOIN prices USING (stock) WHERE status = 'ok'),
{signals("asked", keys="request_id", short="short_rows", long="long_rows")}
SELECT request_id, trade_date, stock, action, price FROM signals WHERE trade_date >= start_date"""

DASHBOARD_SERIES = f"""WITH {HISTORY},
ends AS (SELECT stock, max(trade_date) AS last_date FROM history GROUP BY stock),
continued AS (
    SELECT stock, trade_date, if(close_price > 0, 'Historical', 'Forecast') AS class, close_price AS price FROM history
    UNION ALL
    SELECT stock, trade_date, 'Forecast', arg_min(forecast, forecast_id)
    FROM forecast_log JOIN ends USING (stock)
    WHERE upper(model_type) = 'XGB' AND isfinite(forecast) AND trade_date > last_date
        AND run_date = (SELECT max(run_date) FROM forecast_log)
    GROUP BY stock, trade_date
),
{_crossovers_cte("continued", "stock")},
lines AS (
    SELECT * EXCLUDE (side, signal), if(signal > 0, price, NULL) AS buy_price, if(signal < 0, price, NULL) AS sell_price
    FROM crossings
    UNION ALL
    SELECT DISTINCT stock, trade_date, 'Testing', forecast, NULL, NULL, NULL, NULL
    FROM backtest_points JOIN ends USING (stock)
    WHERE model_type = 'XGB' AND isfinite(forecast) AND training_date = (SELECT max(training_date) FROM backtest_points)
)
SELECT * FROM lines WHERE trade_date >= (SELECT max(trade_date) - 14 FROM raw_prices)"""

DASHBOARD_SUMMARY = f"""WITH ranges AS (
    SELECT * EXCLUDE (model_type) FROM ({FORECAST_RANGE_SUMMARY}) WHERE model_type = 'XGB'
    QUALIFY run_date = max(run_date) OVER (PARTITION BY stock)
),
scores AS (
    SELECT * EXCLUDE (model_type) FROM ({BACKTEST_ERROR_METRICS}) WHERE model_type = 'XGB'
    QUALIFY training_date = max(training_date) OVER (PARTITION BY stock)
)
SELECT * FROM ranges FULL JOIN scores USING (stock)"""
