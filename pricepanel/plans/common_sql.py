"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from pricepanel.defaults import FEATURE_NAMES

CLOSES = """closes AS (
    SELECT DISTINCT stock, trade_date, CASE WHEN isfinite(close_price) THEN close_price END AS close_price
    FROM raw_prices
)"""

SERIES = "series AS (SELECT DISTINCT stock, trade_date, close_price FROM raw_prices WHERE isfinite(close_price))"

PRICES = f"""{SERIES},
prices AS (SELECT stock, trade_date, round_even(close_price * 100, 0)::BIGINT AS cents, cents / 100 AS price
    FROM series)"""

TICKS = """ticks AS (
    SELECT DISTINCT *, quoted_at + to_minutes(utc_offset_minutes) AS local_time, local_time::DATE AS trade_date
    FROM price_ticks WHERE isfinite(price)
)"""

WATCHED = "stock IN (SELECT upper(trim(symbol, ' ')) FROM watchlist)"

FORECASTS_AHEAD = """forecasts AS (
    SELECT stock, upper(model_type) AS model_type, run_date, trade_date, arg_min(forecast, forecast_id) AS forecast
    FROM forecast_log WHERE isfinite(forecast) AND run_date < trade_date GROUP BY ALL
)"""

POINTS = "points AS (SELECT DISTINCT * FROM backtest_points WHERE isfinite(actual) AND isfinite(forecast))"

REVISED = f"""{CLOSES},
winners AS (
    SELECT * FROM price_revisions WHERE isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY fetched_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT stock, trade_date, coalesce(w.close_price, c.close_price) AS close_price, revision_id,
        CASE WHEN c.stock IS NULL THEN 'inserted'
            WHEN revision_id IS NOT NULL AND w.close_price IS DISTINCT FROM c.close_price THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM closes c FULL JOIN winners w USING (stock, trade_date)
)"""

ABSOLUTE_PERCENTAGE_ERROR = (
    "abs(actual - forecast) / greatest(abs(actual), pow(2, -52))"
)

LATEST_MODELS = """models AS (
    SELECT model_id, stock, upper(model_type) AS model_type FROM saved_models
    QUALIFY model_id = max(model_id) OVER (PARTITION BY stock, upper(saved_models.model_type))
)"""

# Each tree leaf with the lower and upper feature bounds defined by its decision path.
LEAVES = f"""nodes AS (SELECT model_id, base_score, tree_weight, unnest(nodes, recursive := true) FROM saved_models),
boxes AS (
    SELECT *, {", ".join(f"'-inf'::DOUBLE AS from_{name}, 'inf'::DOUBLE AS to_{name}" for name in FEATURE_NAMES)}
    FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT n.*, {", ".join(
        f"if(b.feature = '{name}' AND n.node_no % 2 = 0, greatest(from_{name}, b.threshold), from_{name}), "
        f"if(b.feature = '{name}' AND n.node_no % 2 = 1, least(to_{name}, b.threshold), to_{name})"
        for name in FEATURE_NAMES
    )}
    FROM boxes b JOIN nodes n ON n.model_id = b.model_id AND n.tree_no = b.tree_no
        AND (n.node_no + 1) // 2 = b.node_no + 1
),
leaves AS MATERIALIZED (SELECT * FROM boxes WHERE feature IS NULL)"""

IN_LEAF = " AND ".join(
    f"x.{name} >= from_{name} AND x.{name} < to_{name}" for name in FEATURE_NAMES
)
PREDICTION = "any_value(base_score) + any_value(tree_weight) * sum(leaf_value)"


def rounded(expr: str, digits: int) -> str:
    """Return SQL that rounds a double to ``digits`` decimal places by scaling it and rounding half to even."""
    return f"round_even(({expr}) * {10**digits}, 0) / {10**digits}"


def calendar(date: str) -> str:
    """Return SQL for the six calendar features of a date."""
    return f"""day({date})::INT AS day_of_month, (isodow({date}) - 1)::INT AS day_of_week,
        ((day({date}) - 1) // 7 + 1)::INT AS week_of_month, month({date})::INT AS month,
        quarter({date})::INT AS quarter, year({date})::INT AS year"""


def business_days(start_date: str, end_date: str) -> str:
    """Return SQL for the list of weekdays from ``start_date`` to ``end_date``, inclusive."""
    return f"[d::DATE FOR d IN generate_series({start_date}, {end_date}, INTERVAL 1 DAY) IF isodow(d) <= 5]"


def feature_rows(cte_name: str, closes_table: str) -> str:
    """Return a CTE named ``cte_name`` with the complete feature rows of ``closes_table``, including a third lag."""
    return f"""{cte_name} AS (
    SELECT trade_date, stock, close_price, {calendar("trade_date")},
        lag(close_price, 1) OVER w AS close_lag_1, lag(close_price, 2) OVER w AS close_lag_2,
        lag(close_price, 3) OVER w AS close_lag_3, (close_lag_3 + close_lag_2 + close_lag_1) / 3 AS close_ma_3
    FROM (SELECT stock, trade_date, {rounded("close_price", 2)} AS close_price FROM {closes_table})
    WINDOW w AS (PARTITION BY stock ORDER BY trade_date)
    QUALIFY close_price IS NOT NULL AND close_ma_3 IS NOT NULL
)"""


HISTORY = f"""{CLOSES},
{feature_rows("history", "closes")}"""


def signals(
    prices_table: str,
    order: str = "trade_date",
    keys: str = "stock",
    short: str = "3",
    long: str = "15",
) -> str:
    """Return the ``sided`` and ``signals`` CTEs, which apply the crossover strategy to ``prices_table`` in cents."""
    return f"""sided AS (
    SELECT *, CASE WHEN count(*) OVER l = {long}
        THEN sign(sum(cents) OVER s * {long} - sum(cents) OVER l * {short}) END AS side
    FROM {prices_table}
    WINDOW s AS (PARTITION BY {keys} ORDER BY {order} ROWS {short} - 1 PRECEDING),
        l AS (PARTITION BY {keys} ORDER BY {order} ROWS {long} - 1 PRECEDING)
),
signals AS (
    SELECT *, if(side > 0, 'BUY', 'SELL') AS action FROM sided WHERE side <> 0
    QUALIFY side IS DISTINCT FROM lag(side) OVER (PARTITION BY {keys} ORDER BY {order})
)"""
