"""Datasets for the chart page: validated user requests, their signals and chart series."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.defaults import CHART_DAYS, LONG_WINDOW, SHORT_WINDOW
from pricepanel.functions.symbols import symbol_to_ticker
from pricepanel.models.settings import MODEL_TYPES
from pricepanel.operators.series import (
    date_window,
    by_stock,
    cumulative_frame,
    unbounded_frame,
)
from pricepanel.operators.skew import salted_join
from pricepanel.operators.trading import (
    crossover_action_over,
    validate_windows,
    side_from_means,
    side_from_sums,
    signal_price_columns,
    filter_signals,
    trailing_sum,
)

STRATEGY_KEY = ("stock", "short_rows", "long_rows")
MAX_EXACT_DOUBLE_INT = 2.0**53


def _parse_window_length(col_name: str, default: int) -> Column:
    """Parse a window length as a positive integer, returning ``default`` for null input and null for invalid input."""
    text = F.trim(col_name)
    length = F.nullif(
        F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")), F.lit(0)
    )
    return F.when(text.isNull(), default).otherwise(length)


def validate_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per request with defaults applied and a ``status``: its first validation error, or ``ok``."""
    parsed_df = requests.select(
        "request_id",
        symbol_to_ticker("symbol").alias("stock"),
        _parse_window_length("short_window", SHORT_WINDOW).alias("short_rows"),
        _parse_window_length("long_window", LONG_WINDOW).alias("long_rows"),
        F.coalesce(
            "start_date", F.date_sub(F.col("requested_at").cast("date"), CHART_DAYS)
        ).alias("start_date"),
        F.col("model_type").isin(*MODEL_TYPES).eqNullSafe(False).alias("wrong_type"),
    ).distinct()
    known_stocks = prices.select("stock").distinct().withColumn("known", F.lit(True))
    status = (
        F.when(F.col("wrong_type"), "bad_model_type")
        .when(F.col("short_rows").isNull() | F.col("long_rows").isNull(), "bad_window")
        .when(F.col("long_rows") < F.col("short_rows"), "window_order")
        .when(F.col("known").isNull(), "unknown_stock")
        .otherwise("ok")
    )
    joined_df = salted_join(
        parsed_df, known_stocks, ["stock"], spread_by=["request_id"], how="left"
    )
    return joined_df.select(
        "request_id", *STRATEGY_KEY, "start_date", status.alias("status")
    )


def compute_prefix_sums(prices: DataFrame) -> DataFrame:
    """Return each stock's ``dates``, ``prices`` in cents and prefix sums starting at 0, split into two additive parts.

    ``floating`` holds doubles, which are exact for typical stocks; ``decimal`` is then null. Where doubles could lose
    precision, the sums use decimals so that one extreme close cannot corrupt all later sums. In that case, only
    closes that overflow the decimal type remain in ``floating``, and they dominate the total.
    """
    cents = F.col("cents")
    full_window = unbounded_frame(date_window())
    is_large = F.col("is_large")
    # Upper bound on any window's sum multiplied by another window's length.
    max_product = F.sum(F.abs(cents)).over(full_window) * F.count("*").over(full_window)
    flagged_df = by_stock(prices).withColumn(
        "is_large", max_product >= MAX_EXACT_DOUBLE_INT
    )
    decimal_cents = F.when(is_large, cents.try_cast("decimal(24, 0)"))
    parts = {
        "decimal": F.when(is_large, F.coalesce(decimal_cents, F.lit(0))),
        "floating": F.when(decimal_cents.isNull(), cents).otherwise(0.0),
    }
    sums_df = flagged_df.withColumns(
        {
            name: F.sum(part).over(cumulative_frame(date_window()))
            for name, part in parts.items()
        }
    )
    days = F.sort_array(F.collect_list(F.struct("trade_date", "cents", *parts))).alias(
        "days"
    )
    prefix_sums = {
        name: F.array_prepend(
            f"days.{name}", F.lit(0).cast(sums_df.schema[name].dataType)
        )
        for name in parts
    }
    return (
        sums_df.groupBy("stock", "is_large")
        .agg(days)
        .select(
            "stock",
            F.col("days.trade_date").alias("dates"),
            F.col("days.cents").alias("prices"),
            prefix_sums["floating"].alias("floating"),
            F.when(is_large, prefix_sums["decimal"]).alias("decimal"),
        )
    )


def compute_strategy_signals(strategies: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute all signals for each distinct (``stock``, ``short_rows``, ``long_rows``) from prices in ``cents``.

    Window frames cannot vary by row, so ``compute_prefix_sums`` collects each stock's prefix sums into an array.
    The sum over a window of any length then takes two lookups.
    """
    prefix_sums = compute_prefix_sums(prices)
    short = F.col("short_rows")
    long = F.col("long_rows")
    row_number = F.col("index") + 1

    def side_at(end, sums_col="floating"):
        def window_sum(size):
            return F.get(sums_col, end) - F.get(sums_col, end - size)

        return side_from_sums(window_sum(short), short, window_sum(long), long)

    side = F.coalesce(side_at(row_number), side_at(row_number, "decimal"))
    # A row on the same side as the previous row cannot be a signal, so filter it out before the sort.
    side_unchanged = F.col("decimal").isNull() & side_at(row_number).eqNullSafe(
        side_at(row_number - 1)
    )
    candidates = (
        salted_join(strategies, prefix_sums, ["stock"], spread_by=STRATEGY_KEY)
        .select("*", F.posexplode_outer("dates").alias("index", "trade_date"))
        .filter(~side_unchanged)
        .select(
            *STRATEGY_KEY,
            "salt",
            "trade_date",
            F.get("prices", "index").alias("cents"),
            side.alias("side"),
        )
    )
    actions_df = candidates.withColumn(
        "action", crossover_action_over(date_window("salt", "short_rows", "long_rows"))
    )
    return filter_signals(actions_df, *STRATEGY_KEY, "trade_date")


def compute_request_signals(validated_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Return signals on or after each valid request's start date, computing each distinct strategy only once."""
    requests = validated_df.filter(
        (F.col("status") == "ok") & (F.col("short_rows") < F.col("long_rows"))
    )
    signals = compute_strategy_signals(
        requests.select(*STRATEGY_KEY).distinct(), prices
    )
    joined_df = salted_join(requests, signals, STRATEGY_KEY, spread_by=["request_id"])
    return joined_df.filter(F.col("trade_date") >= F.col("start_date")).select(
        "request_id", "trade_date", "stock", "action", "price"
    )


def build_chart_series(
    history: DataFrame,
    forecasts: DataFrame,
    backtests: DataFrame,
    short: int,
    long: int,
) -> DataFrame:
    """Build a history-plus-forecast series with moving averages and signals, and a separate backtest series.

    Each input must have at most one ``price`` per stock and day. Stocks without history are dropped, as
    are forecasts for days that the history already covers.
    """
    validate_windows(short, long)
    price, source = F.col("price"), F.col("source")
    inputs = {"Historical": history, "Forecast": forecasts, "Testing": backtests}
    tagged_dfs = (
        df.select("stock", "trade_date", "price", F.lit(name).alias("source"))
        for name, df in inputs.items()
    )
    # Match the ordering of the per-series window so that all windows share one sort.
    stock_window = unbounded_frame(
        Window.partitionBy("stock").orderBy("traded", "trade_date")
    )
    points = (
        by_stock(reduce(DataFrame.union, tagged_dfs))
        .withColumn("traded", source != "Testing")
        .withColumn(
            "history_end",
            F.max(F.when(source == "Historical", F.col("trade_date"))).over(
                stock_window
            ),
        )
        .filter(F.col("history_end").isNotNull())
        .filter((source != "Forecast") | (F.col("trade_date") > F.col("history_end")))
    )
    series_window = date_window("traded")
    averages = {
        f"sma_{size}": F.when(
            F.col("traded"), trailing_sum("price", size, series_window) / size
        )
        for size in (short, long)
    }
    actions_df = (
        points.withColumns(averages)
        .withColumn(
            "side", side_from_means(F.col(f"sma_{short}"), F.col(f"sma_{long}"))
        )
        .withColumn("action", crossover_action_over(series_window))
    )
    # The chart draws historical points with a non-positive close in the forecast colour.
    label = F.when((source == "Historical") & (price <= 0), "Forecast").otherwise(
        source
    )
    return actions_df.select(
        "stock",
        "trade_date",
        label.alias("class"),
        "price",
        *averages,
        *signal_price_columns(price),
    )
