"""Tests that streaming jobs produce the same tables in any arrival order and recover from mid-batch failures."""

import datetime as dt
from functools import partial

import pyarrow.dataset as ds
import pytest

from pricepanel.sources.tables import Table
from pricepanel.sources.warehouse import Warehouse, read_input
from pricepanel.streaming import closes, closes_sql, quotes, quotes_sql
from pricepanel.streaming.feeds import read_feed
from pricepanel.streaming.state import LookbackContext
from tests.comparing import assert_rows_equal, run_sql, to_tuples
from tests.market import NOON, generate_dirty_tables, day, series, walk, write_tables

TABLES = generate_dirty_tables(seed=7)


@pytest.fixture
def store(spark, out_dir):
    return Warehouse(spark, out_dir)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to the source directory and run a job from its checkpoint until all available data is processed."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run(job, **feeds):
        batch_dir = source_dir / str(len(list(source_dir.iterdir())))
        batch_dir.mkdir()
        write_tables(batch_dir, **feeds)
        streams = [
            read_feed(spark, f"{source_dir}/*/{name}.parquet", name) for name in feeds
        ]
        job(*streams, store=store).trigger(availableNow=True).start().awaitTermination()

    return run


@pytest.fixture
def deliver_in_disorder(deliver, crash_while_writing):
    """Deliver inputs in three out-of-order batches, crashing once while the second writes to ``crash_table``."""

    def run(job, crash_table, *input_names):
        deliver(job, **{name: TABLES[name][0::3] for name in input_names})
        with crash_while_writing(crash_table):
            deliver(job, **{name: TABLES[name][1::3] for name in input_names})
        deliver(job, **{name: TABLES[name][2::3] for name in input_names})

    return run


def test_daily_closes(spark, awkward_market, store, deliver_in_disorder):
    job = partial(
        quotes.daily_close_writer,
        watchlist=read_input(spark, awkward_market, "watchlist"),
    )
    deliver_in_disorder(job, "live_closes", "price_ticks")
    assert_rows_equal(
        quotes.live_closes(store).read(),
        run_sql(awkward_market, quotes_sql.STREAM_DAILY_CLOSES),
    )


def test_signals(awkward_market, store, deliver_in_disorder):
    deliver_in_disorder(quotes.signal_writer, "live_signals", "price_ticks")
    assert_rows_equal(
        quotes.live_signals(store).read(),
        run_sql(awkward_market, quotes_sql.STREAM_CROSSOVER_SIGNALS),
    )


def test_feed_quality(awkward_market, store, deliver_in_disorder):
    deliver_in_disorder(quotes.feed_quality_writer, "feed_quality", "price_ticks")
    assert_rows_equal(
        quotes.feed_quality(store).read(),
        run_sql(awkward_market, quotes_sql.STREAM_FEED_QUALITY),
    )


def test_features(awkward_market, store, deliver_in_disorder):
    deliver_in_disorder(closes.feature_writer, "live_features", "raw_prices")
    assert_rows_equal(
        closes.live_features(store).read(),
        run_sql(awkward_market, closes_sql.STREAM_FEATURE_ROWS),
    )


def test_next_day_forecasts(spark, awkward_market, store, deliver_in_disorder):
    job = partial(
        closes.next_day_writer, models=read_input(spark, awkward_market, "saved_models")
    )
    deliver_in_disorder(job, "next_day_forecasts", "raw_prices")
    assert_rows_equal(
        closes.next_day_forecasts(store).read(),
        run_sql(awkward_market, closes_sql.STREAM_NEXT_DAY_FORECAST),
    )


def test_scoring(awkward_market, store, deliver_in_disorder):
    deliver_in_disorder(
        closes.scoring_writer, "live_performance", "forecast_log", "raw_prices"
    )
    assert_rows_equal(
        closes.live_performance(store).read(),
        run_sql(awkward_market, closes_sql.STREAM_FORECAST_SCORING),
    )


def test_hourly_bars_deduplicate_ticks_across_batches(
    awkward_market, store, deliver, crash_while_writing
):
    ticks = sorted(TABLES["price_ticks"], key=lambda tick: tick[-1])
    batch_size = len(ticks) // 3
    deliver(quotes.hourly_bar_writer, price_ticks=ticks[:batch_size])
    with crash_while_writing("hourly_bars"):
        deliver(quotes.hourly_bar_writer, price_ticks=ticks[: 2 * batch_size])
    deliver(quotes.hourly_bar_writer, price_ticks=ticks)
    bars_df = (
        quotes.hourly_bars(store)
        .read()
        .select("stock", "hour_start", "close_price", "ticks")
    )
    assert_rows_equal(bars_df, run_sql(awkward_market, quotes_sql.STREAM_HOURLY_BARS))
    late_sql = "SELECT DISTINCT * FROM price_ticks WHERE isfinite(price) AND published_at > quoted_at + INTERVAL 1 HOUR"
    assert_rows_equal(
        store.table("late_ticks").read(), run_sql(awkward_market, late_sql)
    )


def test_hourly_bars_keep_ticks_at_or_before_unix_epoch(store, deliver):
    timestamps = [
        dt.datetime(1969, 12, 30),
        dt.datetime(1969, 12, 31),
        dt.datetime(1970, 1, 1),
    ]
    for tick_id, ts in enumerate(timestamps):
        deliver(
            quotes.hourly_bar_writer, price_ticks=[(tick_id, "A", ts, 0, 1.0, ts)] * 2
        )
    assert_rows_equal(
        quotes.hourly_bars(store).read().select("hour_start", "ticks"),
        [(ts, 1) for ts in timestamps],
    )


def test_later_quote_retracts_same_day_signal(store, deliver):
    job = partial(quotes.signal_writer, short=1, long=2)
    signals_table = quotes.live_signals(store)
    yesterday = NOON.replace(day=16)
    later_today = NOON.replace(hour=15)
    deliver(
        job,
        price_ticks=[
            (1, "A", yesterday, 0, 10.0, yesterday),
            (2, "A", NOON, 0, 11.0, NOON),
        ],
    )
    assert to_tuples(signals_table.read()) == [("A", day(0), "BUY", 11.0)]
    deliver(job, price_ticks=[(3, "A", later_today, 0, 10.0, later_today)])
    assert to_tuples(signals_table.read()) == []


def test_late_null_close_deletes_dependent_feature_rows(store, deliver):
    rows = series("A", [1.0, 2.0, 3.0, 4.0, None, 5.0])
    deliver(closes.feature_writer, raw_prices=rows[:4] + rows[5:])
    assert closes.live_features(store).read().count() == 2
    deliver(closes.feature_writer, raw_prices=rows[4:5])
    assert to_tuples(closes.live_features(store).read()) == [
        ("A", day(-2), 4.0, 3.0, 2.0, 2.0)
    ]


def test_duplicate_close_does_not_shift_lag_features(
    spark, make_market, store, deliver
):
    nodes = [
        (0, 0, "close_lag_2", 2.5, 1.0, None),
        (0, 1, None, None, None, -1.0),
        (0, 2, None, None, None, 1.0),
    ]
    models_df = read_input(
        spark,
        make_market(saved_models=[(1, "A", "et", 0.0, 1.0, nodes)]),
        "saved_models",
    )
    rows = series("A", [1.001, 2.001, 3.001])
    for batch in (rows, rows[-1:]):
        deliver(partial(closes.next_day_writer, models=models_df), raw_prices=batch)
        assert to_tuples(closes.next_day_forecasts(store).read()) == [
            ("A", "ET", day(0), day(1), -1.0)
        ]


def test_interrupted_replay_resumes_from_failed_batch(
    spark, small_market, store, crash_while_writing
):
    with crash_while_writing("feed_quality", spare=2):
        quotes.stream_feed_quality(spark, small_market, store.folder, deliveries=4)
    counts_df = quotes.stream_feed_quality(
        spark, small_market, store.folder, deliveries=4
    )
    assert_rows_equal(counts_df, run_sql(small_market, quotes_sql.STREAM_FEED_QUALITY))
    assert len(quotes.feed_quality(store).commits()) == 4


def test_second_replay_processes_only_new_rows(
    spark, make_market, awkward_market, store
):
    quotes.stream_feed_quality(
        spark,
        make_market(price_ticks=TABLES["price_ticks"][::2]),
        store.folder,
        deliveries=1,
    )
    for _ in range(2):
        counts_df = quotes.stream_feed_quality(
            spark, awkward_market, store.folder, deliveries=1
        )
        assert_rows_equal(
            counts_df, run_sql(awkward_market, quotes_sql.STREAM_FEED_QUALITY)
        )


def test_hourly_bars_include_on_time_tick_from_delayed_file(store, deliver):
    for tick_id, ts in enumerate(
        (NOON, NOON.replace(day=20), NOON.replace(day=21), NOON.replace(minute=5))
    ):
        deliver(
            quotes.hourly_bar_writer,
            price_ticks=[(tick_id, "A", ts, 0, float(tick_id), ts)],
        )
    assert to_tuples(quotes.hourly_bars(store).read().orderBy("hour_start"))[0][:4] == (
        "A",
        NOON,
        3.0,
        2,
    )


def count_last_written_rows(store, *table_names):
    paths = (
        store.table(name).commits()[-1].path.removeprefix("file:")
        for name in table_names
    )
    return [ds.dataset(path).count_rows() for path in paths]


@pytest.fixture
def rows_nearby(monkeypatch):
    """Record the number of stored rows scanned by each ``LookbackContext.of`` call."""
    scanned_counts = []
    original_of = LookbackContext.of

    def spy_of(context, daily_df):
        scanned_counts.append(daily_df.filter(context.scanned).count())
        return original_of(context, daily_df)

    monkeypatch.setattr(LookbackContext, "of", spy_of)
    return scanned_counts


def make_daily_ticks(num_days):
    """Generate one tick per day, with IDs spaced so that each falls in a separate bitmap word."""
    prices = [
        (NOON.combine(date, NOON.time()), close)
        for date, _, close in series("A", walk(num_days, 1))
    ]
    return [(100 * i, "A", ts, 0, close, ts) for i, (ts, close) in enumerate(prices)]


def test_small_tick_batch_rewrites_only_affected_bitmap_words_and_days(store, deliver):
    ticks = make_daily_ticks(500)
    for batch in (ticks[:-1], [ticks[0], ticks[-1]]):
        deliver(quotes.feed_quality_writer, price_ticks=batch)
    assert count_last_written_rows(
        store, "state/feed_quality_ticks", "feed_quality"
    ) == [2, 2]
    assert to_tuples(
        quotes.feed_quality(store).read().groupBy().sum("deliveries", "ticks")
    ) == [(501, 500)]


def test_incremental_signals_scan_only_lookback_window(
    make_market, store, deliver, rows_nearby
):
    ticks = make_daily_ticks(500)
    for batch in (ticks[:-2], ticks[-2:]):
        deliver(quotes.signal_writer, price_ticks=batch)
    assert rows_nearby[-2:] == [15 + 2, 15]
    assert count_last_written_rows(
        store, "state/signal_closes", "state/signal_days"
    ) == [2, 2]
    expected = run_sql(
        make_market(price_ticks=ticks), quotes_sql.STREAM_CROSSOVER_SIGNALS
    )
    assert_rows_equal(quotes.live_signals(store).read(), expected)


def test_incremental_features_look_back_only_three_closes(store, deliver, rows_nearby):
    rows = series("A", walk(500, 1))
    for batch in (rows[:-2], rows[-2:]):
        deliver(closes.feature_writer, raw_prices=batch)
    assert rows_nearby[-1] == 3 + 2 and count_last_written_rows(
        store, "live_features"
    ) == [2]


def test_scoring_evicts_scored_forecasts_and_compacts_small_writes(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(Table, "MIN_WRITES_TO_FOLD", 2)
    for i in range(4):
        forecast = (i, day(i + 1), "A", 2.0, "XGB", day(i))
        deliver(
            closes.scoring_writer,
            forecast_log=[forecast],
            raw_prices=[(day(i), "A", 1.5)],
        )
    pending_table = closes.waiting_forecasts(store)
    scored_table = closes.live_performance(store)
    assert_rows_equal(pending_table.read().select("forecast_id"), [(3,)])
    assert_rows_equal(
        scored_table.read().select("forecast_id", "abs_error"),
        [(i, 0.5) for i in range(3)],
    )
    assert pending_table.superseded_folders() and scored_table.superseded_folders()


def test_scoring_filters_closes_to_forecast_dates_before_join(
    spark, store, deliver, monkeypatch
):
    right_row_counts = []
    original_join = type(spark.range(0)).join

    def spy_join(left_df, right_df, *args):
        if "waited" in left_df.columns:
            right_row_counts.append(right_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(type(spark.range(0)), "join", spy_join)
    forecast = (1, day(0), "A", 2.0, "XGB", day(-1))
    deliver(
        closes.scoring_writer,
        forecast_log=[forecast],
        raw_prices=series("A", [1.5] * 200),
    )
    assert_rows_equal(
        closes.live_performance(store).read().select("forecast_id", "abs_error"),
        [(1, 0.5)],
    )
    assert right_row_counts == [1]
