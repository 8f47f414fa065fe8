"""Daily pipelines: a full refresh from quotes to forecasts, and an incremental update without retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import FEATURE_NAMES, FORECAST_HORIZON, INGEST_PERIOD_DAYS
from pricepanel.functions.metrics import absolute_error
from pricepanel.functions.numbers import round_half_even
from pricepanel.models.samples import join_without_broadcast, collect_days_by_stock
from pricepanel.models.scoring import forecast_recursively
from pricepanel.models.settings import BACKTEST_SETTINGS, BASE_SETTINGS, with_settings
from pricepanel.models.training import fit_models
from pricepanel.operators.bars import build_watchlist_closes
from pricepanel.operators.evaluation import LOG_DIGITS, actuals
from pricepanel.operators.features import FeatureSet, feature_rows
from pricepanel.operators.forecasting import build_forecast_origins
from pricepanel.operators.series import max_subquery
from pricepanel.plans import stages
from pricepanel.plans.evening import DailyUpdatePipeline
from pricepanel.sources.schemas import FORECAST_KEY, STOCK_DAY_KEY
from pricepanel.sources.tables import Table
from pricepanel.sources.warehouse import Warehouse, read_input


def _resolve_run_label(final_table: Table, job: str) -> str:
    """Return the job's next run label, reusing the label of a run interrupted before it wrote ``final_table``."""
    completed_labels = [
        commit.label
        for commit in final_table.commits()
        if commit.label.startswith(f"{job}-")
    ]
    return f"{job}-{int(completed_labels[-1].split('-')[1]) + 1 if completed_labels else 1}"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_days: int = INGEST_PERIOD_DAYS,
    horizon: int = FORECAST_HORIZON,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Ingest, build features, train, backtest and forecast, and return the forecasts.

    Every write is tagged with the run label, and each stage reads persisted upstream output. An interrupted
    run resumes on the next call with the same ``out_dir``, skipping writes that are already committed.
    """
    store = Warehouse(spark, out_dir)
    features = FeatureSet(feature_names)
    run_label = _resolve_run_label(store.forecast_log, "refresh")

    ticks = read_input(spark, data_dir, "price_ticks")
    watchlist = read_input(spark, data_dir, "watchlist")
    prices = store.raw_prices.replace(
        build_watchlist_closes(ticks, watchlist, period_days), run_label
    )

    history = stages.rebuild_features(store, feature_rows(prices, features), run_label)

    training_tasks = with_settings(
        collect_days_by_stock(history, features), list(BASE_SETTINGS.values())
    )
    models = stages.save_models(
        store, data_dir, fit_models(training_tasks, features), label=run_label
    )

    backtest_tasks = with_settings(
        stages.build_backtest_samples(history, horizon, features), [BACKTEST_SETTINGS]
    )
    stages.run_backtest(
        store, backtest_tasks, max_subquery(prices), features, "backtest", run_label
    )

    origins = build_forecast_origins(history, horizon, features).withColumn(
        "last_close", F.element_at("closes", -1)
    )
    steps = forecast_recursively(
        join_without_broadcast(models, origins), "doubled", features
    )
    forecasts = steps.withColumns(
        {"model_type": F.upper("model_type"), "run_date": max_subquery(prices)}
    )
    output_columns = (
        "stock",
        "model_type",
        "trade_date",
        "step",
        "last_close",
        "forecast",
        "run_date",
    )
    return stages.log_forecasts(
        store, data_dir, forecasts.select(*output_columns, *features.names), run_label
    ).select(*output_columns)


def daily_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FORECAST_HORIZON,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Merge price revisions, refresh features, forecast with the saved models, publish, and score earlier forecasts.

    Returns the current forecasts, flagging those from this run, with the actual close and error for past dates.
    Batches for the same ``out_dir`` are applied incrementally: each stage processes only changed dates and runs.
    An interrupted run resumes on the next call with the same batch, skipping writes that are already committed.
    """
    pipeline = DailyUpdatePipeline(
        Warehouse(spark, out_dir), data_dir, FeatureSet(feature_names)
    )
    prices = pipeline.merge_prices()
    pipeline.refresh_features()
    forecasts = pipeline.forecast(horizon)
    published = pipeline.publish()
    pipeline.score()

    new_keys = forecasts.select(*FORECAST_KEY, "run_date", F.lit(True).alias("is_new"))
    realized_prices = prices.filter(
        F.col("trade_date") >= published.select(F.min("trade_date")).scalar()
    )
    error = F.when(
        F.col("run_date") < F.col("trade_date"),
        round_half_even(absolute_error(), LOG_DIGITS),
    )
    return (
        published.join(new_keys, [*FORECAST_KEY, "run_date"], "left")
        .join(actuals(realized_prices), STOCK_DAY_KEY, "left")
        .select(
            *FORECAST_KEY,
            "forecast",
            "run_date",
            "is_new",
            "actual",
            error.alias("abs_error"),
        )
        .fillna({"is_new": False})
    )
