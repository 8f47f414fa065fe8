"""Steps that write to the warehouse and are shared by several jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.metrics import rounded_metrics
from pricepanel.models.samples import (
    join_without_broadcast,
    split_train_test,
    collect_days_by_stock,
)
from pricepanel.models.scoring import filter_unregistered_models, forecast_recursively
from pricepanel.models.settings import boosting_parameter_columns
from pricepanel.models.training import fit_models
from pricepanel.operators import changes
from pricepanel.operators.evaluation import (
    BACKTEST_KEY,
    compute_daily_errors,
    forecasts_ahead,
    join_forecasts_to_actuals,
)
from pricepanel.operators.features import FeatureSet
from pricepanel.operators.forecasting import build_forecast_origins
from pricepanel.operators.quality import find_first_unmet_requirement
from pricepanel.operators.registry import run_id, run_metrics, run_params
from pricepanel.operators.series import daily_closes, max_subquery
from pricepanel.sources.schemas import (
    CURRENT_SLOT,
    FORECAST_KEY,
    INPUT_SCHEMAS,
    STOCK_DAY_KEY,
)
from pricepanel.sources.tables import DELETED_COLUMN, KeyedTable, PartitionedTable
from pricepanel.sources.warehouse import (
    Warehouse,
    read_optional_input,
    next_id,
    read_input,
)

METRICS = ("mape", "mae", "wape", "rmse")
CURRENT_FORECASTS = """stock string, model_type string, trade_date date, forecast double, run_date date,
    forecast_id bigint, run_dates array<date>"""
PERFORMANCE_HISTORY = """stock string, model_type string, trade_date date, run_date date, actual double,
    forecast double, abs_error double, pct_error double"""


def merge_revisions(store: Warehouse, data_dir: str, label: str = "") -> DataFrame:
    """Upsert price revisions into ``raw_prices``, seeding it from the input prices if needed, and return the table."""
    table = store.raw_prices
    if not table.exists():
        table.replace(
            daily_closes(
                read_input(store.spark, data_dir, "raw_prices")
            ).sortWithinPartitions("trade_date")
        )
    table.upsert(
        changes.price_changes(
            table.read(), read_input(store.spark, data_dir, "price_revisions")
        ),
        label,
    )
    return table.read()


def applied_revisions(store: Warehouse) -> KeyedTable:
    """Return the state table tracking the revision applied to ``features`` for each stock and date."""
    return store.keyed(
        "state/applied_revisions", STOCK_DAY_KEY, INPUT_SCHEMAS["price_revisions"]
    )


def rebuild_features(store: Warehouse, rows: DataFrame, label: str = "") -> DataFrame:
    """Overwrite ``features`` and clear the applied-revision state so that revisions can be replayed."""
    applied_table = applied_revisions(store)
    if applied_table.exists():
        applied_table.replace(applied_table.read().limit(0), label)
    return store.features.replace(rows, label)


def revise_features(
    store: Warehouse,
    closes: DataFrame,
    revisions: DataFrame,
    features: FeatureSet,
    label: str = "",
) -> DataFrame:
    """Upsert and return the feature rows changed by revisions that have not been applied yet.

    ``revisions`` must be deduplicated by stock and date. ``closes`` holds the daily closes with all revisions applied.
    """
    applied_table = applied_revisions(store)
    pending = revisions.select(applied_table.read().columns).subtract(
        changes.since_first_of(applied_table.read(), revisions)
    )
    recomputed = changes.affected_features(closes, pending, features)
    existing = changes.since_first_of(store.features.read(), revisions).join(
        changes.first_days(pending), "stock"
    )
    affected = existing.filter(F.col("trade_date") >= F.col("first_day")).drop(
        "first_day"
    )
    # Revisions never delete a close, so a row that is incomplete now was not stored before either.
    changed = store.features.upsert(
        changes.differing_rows(
            recomputed.filter(~F.col(DELETED_COLUMN)), affected, STOCK_DAY_KEY
        ),
        label,
    )
    applied_table.upsert(pending, label)
    return changed


def save_models(
    store: Warehouse,
    data_dir: str,
    models: DataFrame,
    slot: Column | None = None,
    label: str = "",
) -> DataFrame:
    """Upsert models into ``saved_models`` by type, stock and slot, and return the stored rows.

    Each new ``model_id`` is greater than any ID already saved or referenced by a registered version.
    """
    first_id = next_id(store, data_dir, "model_id", "saved_models", "model_versions")
    id_columns = {
        "model_id": F.monotonically_increasing_id() + first_id,
        "model_type": F.lower("model_type"),
        "slot": F.lit(CURRENT_SLOT) if slot is None else slot,
    }
    return store.saved_models.upsert(models.withColumns(id_columns), label)


def build_backtest_samples(
    rows: DataFrame, horizon: int, features: FeatureSet, min_train_rows: int = 0
) -> DataFrame:
    """Return each stock's training ``days``, their trailing ``closes``, and the held-out ``dates`` and ``actuals``.

    A horizon of h holds out h - 2 rows, e.g. five business days for h = 7.
    """
    lookback = max(features.lookback, 1)
    samples = split_train_test(
        collect_days_by_stock(rows, features),
        horizon - 2,
        max(lookback, min_train_rows),
    )
    return samples.select(
        "stock",
        "days",
        F.slice("days.close_price", -lookback, lookback).alias("closes"),
        F.col("test_days.trade_date").alias("dates"),
        F.col("test_days.close_price").alias("actuals"),
    )


def run_backtest(
    store: Warehouse,
    samples: DataFrame,
    training_date: Column,
    features: FeatureSet,
    experiment: str,
    label: str = "",
) -> DataFrame:
    """Fit backtest models, save them to ``<experiment>_models`` and score them.

    ``samples`` is the output of ``build_backtest_samples`` with a ``settings`` column added.
    """
    fitted_models = fit_models(samples, features).withColumns(
        {"model_type": F.upper("model_type"), "training_date": training_date}
    )
    models = store.table(f"{experiment}_models").replace(fitted_models, label)
    return score_backtest(store, models, features, experiment, label)


def score_backtest(
    store: Warehouse,
    models: DataFrame,
    features: FeatureSet,
    experiment: str,
    label: str = "",
) -> DataFrame:
    """Score stored backtest models on their held-out days, then write and return the report.

    Writes each forecast step and its features to ``<experiment>_points``, settings and metrics to ``runs``
    and, finally, the scored rows to ``<experiment>_report``.
    """
    steps = forecast_recursively(models, "plain", features).withColumns(
        {
            "actual": F.element_at("actuals", F.col("step")),
            "model_type": F.upper("model_type"),
        }
    )
    id_columns = [
        name for name in ("candidate_id", "model_id") if name in models.columns
    ]
    columns = (
        "trade_date",
        *BACKTEST_KEY,
        "actual",
        "forecast",
        "step",
        *id_columns,
        *features.names,
    )
    points = store.partitioned(
        f"{experiment}_points", "training_date"
    ).replace_partition(steps.select(*columns), label)

    scores = points.groupBy(*BACKTEST_KEY).agg(*rounded_metrics(*METRICS))
    runs = scores.join(models.select("stock", "settings"), "stock").select(
        run_id(F.lit(experiment), *BACKTEST_KEY).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        "stock",
        run_params(
            boosting_parameter_columns()
            | {"features": F.lit(", ".join(features.names))}
        ),
        run_metrics({name.upper(): F.col(name) for name in METRICS}),
    )
    store.runs.upsert(runs, label)

    report = points.join(scores, list(BACKTEST_KEY)).select(
        "trade_date",
        "stock",
        "step",
        *id_columns,
        "actual",
        F.col("forecast").alias("price"),
        *METRICS,
        "model_type",
        "training_date",
        F.lit("Testing").alias("class"),
    )
    return store.table(f"{experiment}_report").replace(report, label)


def generate_run_forecasts(
    rows: DataFrame,
    models: DataFrame,
    run_date: Column,
    horizon: int,
    features: FeatureSet,
    ma_mode: str = "doubled",
) -> DataFrame:
    """Return each model's forecasts and input features for the business days after its stock's last feature row."""
    steps = forecast_recursively(
        join_without_broadcast(models, build_forecast_origins(rows, horizon, features)),
        ma_mode,
        features,
    )
    columns = ("trade_date", "stock", "step", *features.names, "forecast", "model_type")
    return steps.select(*columns, run_date.alias("run_date"))


def log_forecasts(
    store: Warehouse, data_dir: str, forecasts: DataFrame, label: str = ""
) -> DataFrame:
    """Assign IDs to a full run's forecasts, overwrite its ``forecast_log`` partition and return the stored rows."""
    first_id = next_id(store, data_dir, "forecast_id", "forecast_log")
    forecasts_with_ids = forecasts.withColumn(
        "forecast_id", F.monotonically_increasing_id() + first_id
    )
    return store.forecast_log.replace_partition(forecasts_with_ids, label).drop(
        "forecast_id"
    )


def union_with_logged_run(store: Warehouse, forecasts: DataFrame) -> DataFrame:
    """Union a partial run's forecasts with those already logged for the run's other stocks and model types."""
    forecast_log = read_optional_input(store.spark, store.folder, "forecast_log")
    if forecast_log is None:
        return forecasts
    is_same_run = F.col("run_date") == max_subquery(forecasts, "run_date")
    other_forecasts = forecast_log.filter(is_same_run).join(
        forecasts, ["stock", "model_type"], "left_anti"
    )
    if store.forecast_log.exists():
        # Stored runs also include the features of each step.
        step_features = (
            store.forecast_log.read()
            .filter(is_same_run)
            .drop(*forecast_log.drop("forecast_id").columns)
        )
        other_forecasts = other_forecasts.join(step_features, "forecast_id", "left")
    return forecasts.unionByName(other_forecasts, allowMissingColumns=True)


def write_skipped_forecasts(
    store: Warehouse,
    prices: DataFrame,
    saved_models: DataFrame,
    forecasts: DataFrame,
    model_types: Sequence[str],
    label: str = "",
) -> None:
    """Overwrite ``skipped_forecasts`` with each stock and model type that has no forecast, and the reason.

    Covers every stock that has prices or a model.
    """
    models = filter_unregistered_models(saved_models).select("stock", "model_type")
    stocks = prices.select("stock").union(models.select("stock")).distinct()
    expected = stocks.withColumn(
        "model_type", F.explode(F.lit([name.upper() for name in model_types]))
    )
    skipped = find_first_unmet_requirement(
        expected, {"no_model": models, "short_history": forecasts}
    )
    store.table("skipped_forecasts").replace(skipped, label)


def forecast_history(store: Warehouse) -> PartitionedTable:
    return store.partitioned(
        "forecast_history", "run_date", INPUT_SCHEMAS["forecast_log"]
    )


def publish_runs(store: Warehouse, runs: DataFrame, label: str = "") -> DataFrame:
    """Write logged runs to ``forecast_history``, then sync and return ``current_forecasts``."""
    history_table = forecast_history(store)
    runs = history_table.replace_partitions(runs, label)
    current_table = store.keyed("current_forecasts", FORECAST_KEY, CURRENT_FORECASTS)
    current_table.upsert(
        changes.current_forecast_changes(
            current_table.read(), runs, history_table.read()
        ),
        label,
    )
    return current_table.read()


def performance_history(store: Warehouse) -> KeyedTable:
    return store.keyed("performance_history", FORECAST_KEY, PERFORMANCE_HISTORY)


def backfill_performance(
    store: Warehouse, forecast_log: DataFrame, prices: DataFrame
) -> DataFrame:
    """Upsert new and changed rows into ``performance_history`` and return the table.

    A score is deleted if ``forecast_log`` contains its run but no longer its forecast. Scores from other runs are kept.
    """
    history_table = performance_history(store)
    errors = compute_daily_errors(join_forecasts_to_actuals(forecast_log, prices))
    existing = history_table.read()
    logged_run_scores = existing.join(
        forecast_log.select("run_date").distinct(), "run_date", "left_semi"
    )
    orphaned = logged_run_scores.join(
        forecasts_ahead(forecast_log), [*FORECAST_KEY, "run_date"], "left_anti"
    )
    affected = existing.join(
        errors.select(FORECAST_KEY).union(orphaned.select(FORECAST_KEY)),
        FORECAST_KEY,
        "left_semi",
    )
    history_table.upsert(changes.reconcile(errors, affected, FORECAST_KEY))
    return history_table.read()


def log_write_metrics(
    store: Warehouse, table_name: str, metrics: Mapping[str, int]
) -> None:
    """Append the ``price_count_metrics`` observed during a table write to ``write_log``."""
    columns = {"table_name": F.lit(table_name), "written_at": F.current_timestamp()}
    columns |= {name: F.lit(count).cast("bigint") for name, count in metrics.items()}
    store.table("write_log").append(
        store.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
    )
