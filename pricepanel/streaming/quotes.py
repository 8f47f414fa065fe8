"""Streaming jobs on the quote feed.

Each ``*_writer`` takes a stream of ticks and returns a writer that can be started with any trigger. Each
``stream_*`` job replays the archived feed through one of them and returns the table it maintains.
Late ticks are never dropped, so state is persisted in tables rather than on executors.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricepanel.defaults import LONG_WINDOW, SHORT_WINDOW
from pricepanel.functions.dates import bar_start, minutes
from pricepanel.operators.bars import (
    closing_tick,
    build_daily_bars,
    filter_finite_ticks,
    get_watchlist_stocks,
    with_trade_date,
)
from pricepanel.operators.changes import beside_stored, outranking
from pricepanel.operators.series import (
    date_window,
    convert_closes_to_cents,
    cumulative_frame,
)
from pricepanel.operators.trading import (
    crossover_action_over,
    validate_windows,
    with_actions,
)
from pricepanel.session import materialize
from pricepanel.sources.schemas import INPUT_SCHEMAS, STOCK_DAY_KEY
from pricepanel.sources.tables import DELETED_COLUMN, KeyedTable
from pricepanel.sources.warehouse import Warehouse, read_input
from pricepanel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    for_each_batch,
    build_batch_date_filter,
    replay,
)
from pricepanel.streaming.state import LookbackContext, deduplicate_ticks

LATE_AFTER_MINUTES = 60

CLOSES = "stock string, trade_date date, close_price double, quoted_at timestamp_ntz, tick_id bigint"
SIGNALS = "stock string, trade_date date, action string, price double"
SIGNAL_DAYS = f"{SIGNALS}, held int, was_signal boolean"
HOURLY_BARS = """stock string, hour_start timestamp_ntz, close_price double, ticks bigint, quoted_at timestamp_ntz,
    tick_id bigint, quoted_date date"""
TICK_COUNTS = "deliveries bigint, ticks bigint, missing_prices bigint, zero_prices bigint, late_ticks bigint"


def _is_late() -> Column:
    return F.col("published_at") > F.col("quoted_at") + minutes(LATE_AFTER_MINUTES)


def _upsert_closes(
    table: KeyedTable, ticks: DataFrame, closes: DataFrame, label: str
) -> DataFrame:
    """Upsert and return the batch's ``closes`` that are new or come from a later tick than the stored close."""
    stored = table.read().filter(
        build_batch_date_filter(with_trade_date(ticks), "trade_date")
    )
    return table.upsert(
        outranking(closes, stored, STOCK_DAY_KEY, rank=("quoted_at", "tick_id")).drop(
            "stored"
        ),
        label,
    )


def live_closes(store: Warehouse) -> KeyedTable:
    return store.keyed("live_closes", STOCK_DAY_KEY, CLOSES)


def daily_close_writer(
    ticks: DataFrame, watchlist: DataFrame, store: Warehouse
) -> DataStreamWriter:
    """Return a writer that upserts each watchlist stock's daily closing tick into ``live_closes``."""

    def process_batch(batch, label):
        _upsert_closes(
            live_closes(store),
            batch,
            build_daily_bars(batch).join(get_watchlist_stocks(watchlist), "stock"),
            label,
        )

    return for_each_batch(ticks, store, "daily_closes", process_batch)


def stream_daily_closes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the quote feed and return daily closes for watchlist stocks, including arbitrarily late ticks."""
    store = Warehouse(spark, out_dir)
    job = partial(
        daily_close_writer, watchlist=read_input(spark, data_dir, "watchlist")
    )
    replay(store, data_dir, job, {"ticks": "price_ticks"}, deliveries)
    return live_closes(store).read()


def live_signals(store: Warehouse) -> KeyedTable:
    return store.keyed("live_signals", STOCK_DAY_KEY, SIGNALS)


def signal_writer(
    ticks: DataFrame,
    store: Warehouse,
    short: int = SHORT_WINDOW,
    long: int = LONG_WINDOW,
) -> DataStreamWriter:
    """Return a writer that updates ``live_signals``, recomputing only from each stock's earliest changed close.

    The last non-null moving-average side is stored per day as ``held``, so the strategy can resume from any date.
    """
    validate_windows(short, long)
    closes_table = store.keyed("state/signal_closes", STOCK_DAY_KEY, CLOSES)
    daily_state = store.keyed("state/signal_days", STOCK_DAY_KEY, SIGNAL_DAYS)
    is_lookback = F.col("trade_date") < F.col("first_day")
    signal_cols = {
        "action": crossover_action_over(date_window()),
        "price": F.col("cents") / 100,
        "held": F.last("side", ignorenulls=True).over(cumulative_frame(date_window())),
    }

    def process_batch(batch, label):
        context = LookbackContext(
            store,
            "signal",
            _upsert_closes(closes_table, batch, build_daily_bars(batch), label),
            long,
            label,
        )
        prices = beside_stored(
            convert_closes_to_cents(context.of(closes_table.read())),
            context.of(daily_state.read()),
            STOCK_DAY_KEY,
        )
        changed = (
            with_actions(prices, short, long)
            .withColumn(
                "side",
                F.when(is_lookback, F.col("stored.held")).otherwise(F.col("side")),
            )
            .withColumns(signal_cols)
            .filter(
                ~is_lookback
                & (
                    F.struct(*signal_cols)
                    != F.struct(*(f"stored.{name}" for name in signal_cols))
                )
            )
            .select(
                *STOCK_DAY_KEY,
                *signal_cols,
                F.col("stored.action").isNotNull().alias("was_signal"),
            )
        )
        signal_updates = daily_state.upsert(changed, label).filter(
            F.col("action").isNotNull() | F.col("was_signal")
        )
        live_signals(store).upsert(
            signal_updates.withColumn(DELETED_COLUMN, F.col("action").isNull()), label
        )

    return for_each_batch(ticks, store, "signals", process_batch)


def stream_crossover_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the quote feed and return daily buy and sell signals, retracting any invalidated by a later quote."""
    store = Warehouse(spark, out_dir)
    replay(store, data_dir, signal_writer, {"ticks": "price_ticks"}, deliveries)
    return live_signals(store).read()


def hourly_bars(store: Warehouse) -> KeyedTable:
    return store.keyed(
        "hourly_bars", ("stock", "hour_start", "quoted_date"), HOURLY_BARS
    )


def hourly_bar_writer(ticks: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Return a writer that updates ``hourly_bars`` and appends late ticks to ``late_ticks``.

    A tick is late if it is published more than an hour after its quote time. Every tick with a finite price
    reaches one of the two tables exactly once, regardless of delivery order or duplicates.
    """
    bars_table = hourly_bars(store)
    late_table = store.table("late_ticks", INPUT_SCHEMAS["price_ticks"])
    time_cols = {
        "hour_start": bar_start("quoted_at", 60),
        "quoted_date": F.col("quoted_at").cast("date"),
    }

    def process_batch(batch, label):
        new_ticks = materialize(
            deduplicate_ticks(store, "hourly_bar", filter_finite_ticks(batch), label)
        )
        late_table.compact(order="published_at")
        late_table.append(new_ticks.filter(_is_late()), label)
        on_time_ticks = new_ticks.filter(~_is_late()).withColumns(
            time_cols | {"ticks": F.lit(1), "fresh": F.lit(True)}
        )
        stored = (
            bars_table.read()
            .filter(build_batch_date_filter(on_time_ticks, "quoted_date"))
            .withColumnRenamed("close_price", "price")
        )
        merged = (
            on_time_ticks.unionByName(stored, allowMissingColumns=True)
            .groupBy(bars_table.keys)
            .agg(
                closing_tick(),
                F.sum("ticks").alias("ticks"),
                F.bool_or("fresh").alias("changed"),
            )
        )
        bars_table.upsert(
            merged.filter("changed").select(*bars_table.keys, "ticks", "closing.*"),
            label,
        )

    return for_each_batch(ticks, store, "hourly_bars", process_batch)


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the quote feed and return hourly bars, dropping duplicates and routing late ticks to a separate table."""
    store = Warehouse(spark, out_dir)
    replay(store, data_dir, hourly_bar_writer, {"ticks": "price_ticks"}, deliveries)
    return (
        hourly_bars(store).read().select("stock", "hour_start", "close_price", "ticks")
    )


def feed_quality(store: Warehouse) -> KeyedTable:
    return store.keyed(
        "feed_quality", ("published_date",), f"published_date date, {TICK_COUNTS}"
    )


def feed_quality_writer(ticks: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Return a writer that adds each batch's deliveries and new ticks to the daily counts in ``feed_quality``."""
    quality_table = feed_quality(store)
    price = F.col("price")
    published_date = F.col("published_at").cast("date").alias("published_date")
    metric_conditions = {
        "ticks": F.lit(True),
        "missing_prices": price.isNull() | F.isnan(price),
        "zero_prices": price == 0,
        "late_ticks": _is_late(),
    }

    def process_batch(batch, label):
        delivery_counts = batch.groupBy(published_date).agg(
            F.count("*").alias("deliveries")
        )
        new_ticks = deduplicate_ticks(store, "feed_quality", batch, label)
        tick_counts = new_ticks.groupBy(published_date).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        stored = quality_table.read().join(
            delivery_counts, "published_date", "left_semi"
        )
        combined = stored.unionByName(
            delivery_counts.join(tick_counts, "published_date", "left").fillna(0)
        )
        totals = (
            F.sum(name).alias(name) for name in ("deliveries", *metric_conditions)
        )
        quality_table.upsert(combined.groupBy("published_date").agg(*totals), label)

    return for_each_batch(ticks, store, "feed_quality", process_batch)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay the quote feed and return data quality metrics per publication date.

    The metrics count deliveries, distinct ticks, missing prices, zero prices and late ticks.
    """
    store = Warehouse(spark, out_dir)
    replay(store, data_dir, feed_quality_writer, {"ticks": "price_ticks"}, deliveries)
    return feed_quality(store).read()
