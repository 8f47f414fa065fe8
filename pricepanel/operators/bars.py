"""Aggregate quotes into bars and resample daily bars. All use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import bar_start, to_exchange_time
from pricepanel.functions.numbers import is_finite
from pricepanel.functions.symbols import normalize_ticker
from pricepanel.operators.series import by_stock, max_subquery, filter_trailing_period

# Maps each multi-day bar interval to its calendar unit.
CALENDAR_INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def closing_tick() -> Column:
    """Aggregate to the latest quote as a struct named ``closing``, breaking ties by highest ``tick_id``."""
    return F.max(
        F.struct("quoted_at", "tick_id", F.col("price").alias("close_price"))
    ).alias("closing")


def filter_finite_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(is_finite("price"))


def deduplicate_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate finite-price ticks, selecting only ``tick_id``, ``stock``, ``extra_columns`` and ``price``."""
    return (
        filter_finite_ticks(ticks)
        .select("tick_id", "stock", *extra_columns, "price")
        .distinct()
    )


def with_trade_date(ticks: DataFrame) -> DataFrame:
    """Add the venue-local ``trade_date``, which may differ from the UTC date."""
    return ticks.withColumn(
        "trade_date", to_exchange_time("quoted_at", "utc_offset_minutes").cast("date")
    )


def get_watchlist_stocks(watchlist: DataFrame) -> DataFrame:
    """Return the distinct normalised tickers in a manually maintained watchlist."""
    return (
        watchlist.select(normalize_ticker("symbol").alias("stock"))
        .filter(F.col("stock").isNotNull())
        .distinct()
    )


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Return the closing tick's ``close_price``, ``quoted_at`` and ``tick_id`` per stock and venue-local date."""
    bars = (
        with_trade_date(filter_finite_ticks(ticks))
        .groupBy("stock", "trade_date")
        .agg(closing_tick())
    )
    return bars.select(
        "stock",
        "trade_date",
        "closing.close_price",
        "closing.quoted_at",
        "closing.tick_id",
    )


def build_watchlist_closes(
    ticks: DataFrame, watchlist: DataFrame, period_days: int
) -> DataFrame:
    """Return daily closes of watchlist stocks for the trailing period ending on the feed's latest trade date."""
    # The inner join is not pushed below the aggregate, so high-volume stocks are joined as daily rows, not ticks.
    closes = build_daily_bars(ticks).join(get_watchlist_stocks(watchlist), "stock")
    recent_closes = filter_trailing_period(
        closes, period_days, max_subquery(with_trade_date(ticks))
    )
    return recent_closes.select("trade_date", "stock", "close_price")


def build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Return each stock's close for every UTC minute that has a quote."""
    bars = (
        filter_finite_ticks(ticks)
        .groupBy("stock", bar_start("quoted_at", 1).alias("bar_start"))
        .agg(closing_tick())
    )
    return bars.select("stock", "bar_start", "closing.close_price")


def build_venue_time_bars(ticks: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Build bars with a close and tick count for each interval in minutes, aligned to venue-local midnight."""
    if not intervals or min(intervals) < 1:
        raise ValueError(
            f"Bar intervals must be at least one minute, got {list(intervals)}"
        )
    return (
        deduplicate_ticks(ticks, "quoted_at", "utc_offset_minutes")
        .withColumn("local_time", to_exchange_time("quoted_at", "utc_offset_minutes"))
        .withColumn("interval_minutes", F.explode(F.lit(sorted(set(intervals)))))
        .groupBy(
            "stock",
            "interval_minutes",
            bar_start("local_time", F.col("interval_minutes")).alias("bar_start"),
        )
        .agg(closing_tick(), F.count("*").alias("ticks"))
        .select(
            "stock", "interval_minutes", "bar_start", "closing.close_price", "ticks"
        )
    )


def build_calendar_bars(closes: DataFrame) -> DataFrame:
    """Return each stock's last close for every week, month and quarter with data."""
    periods = [
        F.struct(
            F.lit(name).alias("bar_interval"),
            F.trunc("trade_date", unit).alias("period_start"),
        )
        for name, unit in CALENDAR_INTERVALS.items()
    ]
    return (
        by_stock(closes)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("stock", "bar_interval", "period_start")
        .agg(
            F.max("trade_date").alias("close_date"),
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.count("*").alias("observations"),
        )
    )
