"""The moving-average crossover strategy.

A row's ``side`` is +1 while the short average is above the long one, -1 while below, and null while
they are equal or incomplete. The first side and every change of side is a signal. Sides are computed
from sums of whole cents, so a period of flat prices never produces a false crossover.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricepanel.functions.numbers import ZERO_TOLERANCE
from pricepanel.operators.series import date_window, by_stock, earlier, unbounded_frame
from pricepanel.operators.skew import sliced_window

BUY, SELL = "BUY", "SELL"


def validate_windows(short: int, long: int) -> None:
    for size in (short, long):
        if not isinstance(size, int) or isinstance(size, bool) or size < 1:
            raise ValueError(
                f"A moving-average length must be a positive integer, got {size!r}"
            )
    if long < short:
        raise ValueError(
            f"The long window ({long}) must not be below the short one ({short})"
        )


def side_from_sums(
    short_sum: Column, short: Column | int, long_sum: Column, long: Column | int
) -> Column:
    """Compute the side from two sums of cents, cross-multiplying to avoid rounding errors."""
    return F.nullif(F.signum(short_sum * long - long_sum * short).cast("int"), F.lit(0))


def side_from_means(short_mean: Column, long_mean: Column) -> Column:
    """Compute the side for fractional-cent prices, such as forecasts. Differences within tolerance are ties."""
    diff = short_mean - long_mean
    return F.when(diff > ZERO_TOLERANCE, 1).when(diff < -ZERO_TOLERANCE, -1)


def trailing_sum(column: str, size: int, window: WindowSpec) -> Column:
    """Return the rolling sum of ``size`` rows, including the current row, or null until the window is full."""
    return F.when(
        F.row_number().over(window) >= size,
        F.sum(column).over(window.rowsBetween(1 - size, 0)),
    )


def crossover_action(previous_side: Column) -> Column:
    """Return BUY or SELL where ``side`` is non-null and differs from ``previous_side``, otherwise null."""
    side = F.col("side")
    return (
        F.when(side.eqNullSafe(previous_side), None)
        .when(side > 0, BUY)
        .when(side < 0, SELL)
    )


def crossover_action_over(window: WindowSpec) -> Column:
    """Apply ``crossover_action`` using the last non-null side before the current row in the window."""
    return crossover_action(F.last("side", ignorenulls=True).over(earlier(window)))


def with_trailing_sums(prices: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Add a ``cents_<size>`` trailing sum column for each window size."""
    return by_stock(prices).withColumns(
        {f"cents_{size}": trailing_sum("cents", size, date_window()) for size in sizes}
    )


def _side(short: int, long: int) -> Column:
    return side_from_sums(F.col(f"cents_{short}"), short, F.col(f"cents_{long}"), long)


def with_actions(prices: DataFrame, short: int, long: int) -> DataFrame:
    """Add both trailing sums, ``side`` and ``action`` to daily prices in ``cents``."""
    validate_windows(short, long)
    sides_df = with_trailing_sums(prices, (short, long)).withColumn(
        "side", _side(short, long)
    )
    return sides_df.withColumn("action", crossover_action_over(date_window()))


def signal_price_columns(price: Column) -> list[Column]:
    """Return ``buy_price`` and ``sell_price`` columns: the price on rows with that action, otherwise null."""
    return [
        F.when(F.col("action") == action, price).alias(f"{action.lower()}_price")
        for action in (BUY, SELL)
    ]


def build_signal_table(prices: DataFrame, short: int, long: int) -> DataFrame:
    """Return daily prices and moving averages, with ``buy_price`` or ``sell_price`` set on signal days."""
    price = F.col("cents") / 100
    sma_columns = [
        (F.col(f"cents_{size}") / (100 * size)).alias(f"sma_{size}")
        for size in dict.fromkeys((short, long))
    ]
    actions_df = with_actions(prices, short, long)
    return actions_df.select(
        "stock",
        "trade_date",
        price.alias("price"),
        *sma_columns,
        *signal_price_columns(price),
    )


def filter_signals(df: DataFrame, *keys: str) -> DataFrame:
    """Filter to rows with an action and select ``keys``, ``action`` and ``price``."""
    return df.filter(F.col("action").isNotNull()).select(
        *keys, "action", (F.col("cents") / 100).alias("price")
    )


def compute_intraday_signals(bars: DataFrame, short: int, long: int) -> DataFrame:
    """Compute signals from intraday bars in ``cents``, partitioning by stock and week."""
    validate_windows(short, long)
    order_by = ("bar_start",)
    week = F.trunc(F.col("bar_start").cast("date"), "week")

    def compute_side(window):
        sums = [trailing_sum("cents", size, window) for size in (short, long)]
        return {"side": side_from_sums(sums[0], short, sums[1], long)}

    def compute_action(window):
        return {"action": crossover_action(F.lag("side").over(window))}

    sides_df = sliced_window(bars, order_by, week, long - 1, compute_side).filter(
        F.col("side").isNotNull()
    )
    return filter_signals(
        sliced_window(sides_df, order_by, week, 1, compute_action), "stock", "bar_start"
    )


def compute_trading_profit(prices: DataFrame, short: int, long: int) -> DataFrame:
    """Compute each stock's profit from trading one share on every signal.

    An open position is valued at the last price; otherwise the profit is rounded to whole currency units.
    ``return_pct`` is the profit as a percentage of the first price. ``reported_pct`` preserves the figure
    used in earlier reports, which for an open position is 100 times the profit.
    """
    action = F.col("action")
    cents = F.col("cents")
    is_holding = F.col("holding")
    positions_df = (
        with_actions(prices, short, long)
        .groupBy("stock")
        .agg(
            F.count_if(action == BUY).alias("buys"),
            F.count_if(action == SELL).alias("sells"),
            F.max_by("side", F.when(action.isNotNull(), F.col("trade_date")))
            .eqNullSafe(1)
            .alias("holding"),
            F.sum(
                F.when(action.isNotNull(), -F.col("side") * cents).otherwise(0.0)
            ).alias("cash"),
            F.min_by(cents, "trade_date").alias("first_cents"),
            F.max_by(cents, "trade_date").alias("last_cents"),
        )
    )
    profit_cents = F.when(is_holding, F.col("cash") + F.col("last_cents")).otherwise(
        F.rint(F.col("cash") / 100) * 100 + 0.0
    )
    return_pct = F.rint(F.try_divide(profit_cents * 1000, "first_cents")) / 10 + 0.0
    return positions_df.select(
        "stock",
        "buys",
        "sells",
        "holding",
        (profit_cents / 100).alias("profit"),
        return_pct.alias("return_pct"),
        F.when(is_holding, profit_cents).otherwise(return_pct).alias("reported_pct"),
    )


def build_trade_ledger(prices: DataFrame, short: int, long: int) -> DataFrame:
    """Return one row per buy, closed by the next sell or, if still open, valued at the stock's last price."""
    window = date_window()
    last_values = {
        f"last_{name}": F.last(name).over(unbounded_frame(window))
        for name in ("trade_date", "cents")
    }
    signals_df = with_actions(prices.withColumns(last_values), short, long).filter(
        F.col("action").isNotNull()
    )
    paired_df = signals_df.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in ("trade_date", "cents")}
    )
    exit_date = F.coalesce("next_trade_date", "last_trade_date")
    exit_cents = F.coalesce("next_cents", "last_cents")
    return paired_df.filter(F.col("action") == BUY).select(
        "stock",
        F.col("trade_date").alias("buy_date"),
        (F.col("cents") / 100).alias("buy_price"),
        exit_date.alias("exit_date"),
        (exit_cents / 100).alias("exit_price"),
        F.col("next_trade_date").isNull().alias("is_open"),
        ((exit_cents - F.col("cents")) / 100).alias("gain"),
        F.datediff(exit_date, "trade_date").alias("days_held"),
    )


def sweep_window_pairs(
    prices: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the trade count, gain and rank of every (short, long) pair per stock, sorting its prices once.

    A trade's gain is the sum of the daily price changes while it is open, so buys need not be paired with sells.
    """
    for short, long in pairs:
        validate_windows(short, long)
    window = date_window()
    suffixes = {pair: "{}_{}".format(*pair) for pair in pairs}
    previous_sides = {
        f"held_{suffix}": F.last(f"side_{suffix}", ignorenulls=True).over(
            earlier(window)
        )
        for suffix in suffixes.values()
    }
    daily_df = (
        with_trailing_sums(prices, sorted({size for pair in pairs for size in pair}))
        .withColumns(
            {f"side_{suffix}": _side(*pair) for pair, suffix in suffixes.items()}
        )
        .withColumns(
            previous_sides | {"move": F.col("cents") - F.lag("cents").over(window)}
        )
    )
    pair_metrics = [F.expr(f"""struct(
            {short} AS short_rows,
            {long} AS long_rows,
            count_if(side_{suffix} = 1 AND held_{suffix} IS DISTINCT FROM 1) AS trades,
            sum(if(held_{suffix} = 1, move, 0)) / 100 AS gain
        )""") for (short, long), suffix in suffixes.items()]
    rank_window = Window.partitionBy("stock").orderBy(
        F.desc("gain"), "short_rows", "long_rows"
    )
    results_df = (
        daily_df.groupBy("stock")
        .agg(F.array(*pair_metrics).alias("results"))
        .select("stock", F.inline_outer("results"))
    )
    return results_df.withColumn("place", F.row_number().over(rank_window))
