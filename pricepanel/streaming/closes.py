"""Streaming jobs on daily closes, which may arrive out of order or duplicated.

Each ``*_writer`` takes streams and returns a writer that can be started with any trigger. Each ``stream_*`` job
replays the archived tables through one of them and returns its output table. Late data is never dropped,
so state is persisted in tables under ``state/`` rather than on executors.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricepanel.functions.dates import next_business_day
from pricepanel.functions.metrics import absolute_error
from pricepanel.functions.numbers import round_half_even
from pricepanel.models.samples import join_without_broadcast
from pricepanel.models.scoring import forecast_recursively, get_latest_models
from pricepanel.operators.changes import affected_features
from pricepanel.operators.evaluation import actuals, filter_valid_forecasts
from pricepanel.operators.features import DEFAULT_FEATURES, FeatureSet
from pricepanel.operators.series import daily_closes, last_rows, get_valid_closes
from pricepanel.session import materialize
from pricepanel.sources.schemas import STOCK_DAY_KEY
from pricepanel.sources.tables import DELETED_COLUMN, KeyedTable, Table
from pricepanel.sources.warehouse import Warehouse, read_input
from pricepanel.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    for_each_batch,
    build_batch_date_filter,
    replay,
)
from pricepanel.streaming.state import LookbackContext

PRICE_FEATURES = FeatureSet([*DEFAULT_FEATURES.lags, *DEFAULT_FEATURES.averages])

CLOSES = "stock string, trade_date date, close_price double"
FORECASTS = "forecast_id bigint, stock string, model_type string, run_date date, trade_date date, forecast double"
TAILS = "stock string, days array<struct<trade_date: date, close_price: double>>"
NEXT_DAY = (
    "stock string, model_type string, last_date date, trade_date date, forecast double"
)


def _append_new_days(
    table: Table, closes_df: DataFrame, date_filter: Column, label: str
) -> DataFrame:
    """Append and return the closes whose stock and trade date are not already in the table."""
    table.compact(order="trade_date")
    return table.append(
        closes_df.join(table.read().filter(date_filter), STOCK_DAY_KEY, "left_anti"),
        label,
    )


def live_features(store: Warehouse) -> KeyedTable:
    return store.keyed(
        "live_features",
        STOCK_DAY_KEY,
        ", ".join([CLOSES, *(f"{name} double" for name in PRICE_FEATURES.names)]),
    )


def feature_writer(prices: DataFrame, store: Warehouse) -> DataStreamWriter:
    """Build the ``live_features`` writer. A late close updates or deletes rows whose lookback window includes it."""
    closes_table = store.table("state/feature_closes", CLOSES)
    features_table = live_features(store)

    def process_batch(batch_df, label):
        new_df = _append_new_days(
            closes_table,
            daily_closes(batch_df),
            build_batch_date_filter(batch_df, "trade_date"),
            label,
        )
        context = LookbackContext(
            store, "feature", new_df, PRICE_FEATURES.lookback, label
        )
        features_table.upsert(
            affected_features(
                context.of(closes_table.read()).drop("first_day"),
                new_df,
                PRICE_FEATURES,
            ),
            label,
        )

    return for_each_batch(prices, store, "features", process_batch)


def stream_feature_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally compute lag and moving-average features from daily closes, correcting for late arrivals."""
    store = Warehouse(spark, out_dir)
    replay(store, data_dir, feature_writer, {"prices": "raw_prices"}, deliveries)
    return live_features(store).read()


def next_day_forecasts(store: Warehouse) -> KeyedTable:
    return store.keyed("next_day_forecasts", ("stock", "model_type"), NEXT_DAY)


def next_day_writer(
    prices: DataFrame, models: DataFrame, store: Warehouse
) -> DataStreamWriter:
    """Build the ``next_day_forecasts`` writer. State holds only the last three closes per stock.

    The latest models are selected once, when the writer is built. Each batch shuffles only the models for its stocks.
    """
    latest_models_df = materialize(get_latest_models(models))
    state_table = store.keyed("state/last_closes", ("stock",), TAILS)
    lookback = DEFAULT_FEATURES.lookback

    def update_last_closes(batch_df, label):
        state_df = state_table.read().join(
            batch_df.select("stock").distinct(), "stock", "left_semi"
        )
        rounded_df = batch_df.withColumn(
            "close_price", round_half_even("close_price", 2)
        )
        closes_df = get_valid_closes(
            rounded_df.unionByName(state_df.select("stock", F.inline("days")))
        )
        close_struct = F.struct("trade_date", "close_price")
        new_state_df = (
            last_rows(closes_df, lookback)
            .groupBy("stock")
            .agg(F.sort_array(F.collect_list(close_struct)).alias("days"))
        )
        return state_table.upsert(new_state_df, label)

    def process_batch(batch_df, label):
        last_date = F.element_at("days.trade_date", -1)
        origins_df = (
            update_last_closes(batch_df, label)
            .filter(F.size("days") == lookback)
            .select(
                "stock",
                last_date.alias("last_date"),
                F.col("days.close_price").alias("closes"),
                F.array(next_business_day(last_date)).alias("dates"),
            )
        )
        steps_df = forecast_recursively(
            join_without_broadcast(
                latest_models_df.join(origins_df, "stock", "left_semi"), origins_df
            ),
            "plain",
        )
        forecasts = steps_df.select(
            "stock", "model_type", "last_date", "trade_date", "forecast"
        )
        next_day_forecasts(store).upsert(forecasts, label)

    return for_each_batch(prices, store, "next_day", process_batch)


def stream_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Forecast each stock's next business day with its saved models, refreshing whenever a close arrives."""
    store = Warehouse(spark, out_dir)
    build_writer = partial(
        next_day_writer, models=read_input(spark, data_dir, "saved_models")
    )
    replay(store, data_dir, build_writer, {"prices": "raw_prices"}, deliveries)
    return next_day_forecasts(store).read()


def live_performance(store: Warehouse) -> Table:
    return store.table(
        "live_performance", f"{FORECASTS}, actual double, abs_error double"
    )


def waiting_forecasts(store: Warehouse) -> KeyedTable:
    return store.keyed(
        "state/waiting_forecasts", ("forecast_id", "trade_date"), FORECASTS
    )


def scoring_writer(
    forecasts: DataFrame, prices: DataFrame, store: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends each forecast to ``live_performance`` as soon as both it and its close have arrived.

    Forecasts are evicted from state once scored. Closes are retained because a forecast may arrive arbitrarily late.
    """
    pending_table = waiting_forecasts(store)
    actuals_table = store.table(
        "state/scoring_actuals", "stock string, trade_date date, actual double"
    )
    performance_table = live_performance(store)
    valid_forecasts_df = filter_valid_forecasts(forecasts).filter(
        F.col("run_date") < F.col("trade_date")
    )
    is_scored = F.col("actual").isNotNull()

    def process_batch(batch_df, label):
        dates_df = materialize(
            batch_df.select(
                "trade_date", F.isnotnull("forecast_id").alias("is_forecast")
            ).distinct()
        )
        batch_date_filter = build_batch_date_filter(dates_df, "trade_date")
        _append_new_days(actuals_table, actuals(batch_df), batch_date_filter, label)
        pending_df = (
            pending_table.read()
            .filter(batch_date_filter)
            .withColumn("waited", F.lit(True))
        )
        new_df = (
            batch_df.filter(F.col("forecast_id").isNotNull())
            .drop("close_price")
            .withColumn("waited", F.lit(False))
        )
        # A batch may contain years of closes, so restrict the join to dates that have a forecast.
        forecast_date_filter = build_batch_date_filter(
            dates_df.filter("is_forecast").unionByName(
                pending_df, allowMissingColumns=True
            ),
            "trade_date",
        )
        joined_df = materialize(
            pending_df.unionByName(new_df).join(
                actuals_table.read().filter(forecast_date_filter), STOCK_DAY_KEY, "left"
            )
        )
        performance_table.compact(order="trade_date")
        performance_table.append(
            joined_df.filter(is_scored)
            .withColumn("abs_error", absolute_error())
            .drop("waited"),
            label,
        )
        # Update the pending state last so a retried batch can still read the forecasts it evicts.
        pending_table.upsert(
            joined_df.filter(F.col("waited") == is_scored).withColumnRenamed(
                "waited", DELETED_COLUMN
            ),
            label,
        )

    return for_each_batch(
        valid_forecasts_df.unionByName(prices, allowMissingColumns=True),
        store,
        "scoring",
        process_batch,
    )


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score each forecast as soon as both it and the matching close have arrived, in either order."""
    store = Warehouse(spark, out_dir)
    replay(
        store,
        data_dir,
        scoring_writer,
        {"forecasts": "forecast_log", "prices": "raw_prices"},
        deliveries,
    )
    return live_performance(store).read()
