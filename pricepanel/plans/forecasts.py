"""Jobs that generate and publish forecasts for upcoming business days."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import FEATURE_NAMES, FORECAST_HORIZON
from pricepanel.models.samples import join_without_broadcast
from pricepanel.models.scoring import (
    MODEL_COLUMNS,
    forecast_recursively,
    get_latest_models,
)
from pricepanel.models.settings import resolve_model_types
from pricepanel.operators.features import FeatureSet, feature_rows
from pricepanel.operators.forecasting import (
    validate_ma_mode,
    build_forecast_origins,
    forecast_with_predictors,
    build_future_frame,
)
from pricepanel.operators.quality import find_first_unmet_requirement
from pricepanel.operators.registry import (
    INFERENCE,
    filter_by_registry,
    production_versions,
)
from pricepanel.operators.series import filter_by_symbol, max_subquery
from pricepanel.plans.stages import (
    generate_run_forecasts,
    log_forecasts,
    publish_runs,
    write_skipped_forecasts,
    union_with_logged_run,
)
from pricepanel.session import materialize
from pricepanel.sources.warehouse import Warehouse, read_input


def _build_origins(prices: DataFrame, horizon: int, features: FeatureSet) -> DataFrame:
    return build_forecast_origins(feature_rows(prices, features), horizon, features)


def future_feature_frame(
    spark: SparkSession,
    data_dir: str,
    horizon: int = FORECAST_HORIZON,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Build model-agnostic rows for each stock's upcoming business days, with calendar features and first-step lags."""
    features = FeatureSet(feature_names)
    return build_future_frame(
        _build_origins(read_input(spark, data_dir, "raw_prices"), horizon, features),
        features,
    )


def baseline_forecasts(
    spark: SparkSession, data_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Forecast with three untrained baseline predictors, in both moving-average update modes."""
    forecasts = forecast_with_predictors(
        _build_origins(read_input(spark, data_dir, "raw_prices"), horizon, FeatureSet())
    )
    return forecasts.select(
        "stock", "predictor", "ma_mode", "trade_date", "step", "close_ma_3", "forecast"
    )


def forecast_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: dt.date | None = None,
    model_type: str | None = None,
    symbol: str | None = None,
    write: bool = True,
    horizon: int = FORECAST_HORIZON,
    ma_mode: str = "doubled",
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Forecast each stock with its latest saved model of each type. ``run_date`` defaults to the latest price date.

    With ``write``, overwrites this run's rows in ``forecast_log`` and records in ``skipped_forecasts`` the
    stock and model type pairs with no model or insufficient history.
    """
    model_types = resolve_model_types(model_type)
    features = FeatureSet(feature_names)
    validate_ma_mode(ma_mode)
    all_prices = read_input(spark, data_dir, "raw_prices")
    prices = filter_by_symbol(all_prices, symbol)
    saved_models = filter_by_symbol(read_input(spark, data_dir, "saved_models"), symbol)

    models = get_latest_models(saved_models, model_types if model_type else None)
    run_date_col = F.lit(run_date) if run_date else max_subquery(all_prices)
    forecasts = generate_run_forecasts(
        feature_rows(prices, features), models, run_date_col, horizon, features, ma_mode
    )
    if not write:
        return forecasts

    store = Warehouse(spark, out_dir)
    if model_type or symbol:
        forecasts = materialize(forecasts)
        log_forecasts(store, data_dir, union_with_logged_run(store, forecasts))
    else:
        forecasts = log_forecasts(store, data_dir, forecasts)
    write_skipped_forecasts(store, prices, saved_models, forecasts, model_types)
    return forecasts


def forecast_with_production_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FORECAST_HORIZON,
    registry: str = INFERENCE,
) -> DataFrame:
    """Forecast each stock with its Production model version from the given registry.

    Overwrites ``production_forecasts`` and ``unserved_stocks``, which lists each stock with no forecast and the reason.
    """
    store = Warehouse(spark, out_dir)
    prices = read_input(spark, data_dir, "raw_prices")
    saved_models = read_input(spark, data_dir, "saved_models").select(
        "model_id", *MODEL_COLUMNS
    )
    versions = filter_by_registry(
        read_input(spark, data_dir, "model_versions"), registry
    )
    production = (
        production_versions(versions)
        .filter("found")
        .select("stock", "version_no", "model_id")
    )

    # Join the small inputs first and the models last, so that each model is shuffled at most once.
    scoring_inputs = join_without_broadcast(
        saved_models,
        _build_origins(prices, horizon, FeatureSet()).join(production, "stock"),
        "model_id",
    )
    predictions = forecast_recursively(scoring_inputs, "doubled").select(
        "trade_date", "stock", "version_no", "forecast"
    )
    forecasts = store.table("production_forecasts").replace(predictions)

    loadable_versions = production.join(saved_models, "model_id", "left_semi")
    requirements = {
        "no_production": production,
        "model_missing": loadable_versions,
        "short_history": forecasts,
    }
    store.table("unserved_stocks").replace(
        find_first_unmet_requirement(prices.select("stock").distinct(), requirements)
    )
    return forecasts


def publish_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Merge one or all logged runs into ``current_forecasts``, keeping the latest per stock, model type and day.

    The full runs are retained in ``forecast_history``. Publishing a corrected run replaces its previous version.
    """
    log = read_input(spark, data_dir, "forecast_log")
    current = publish_runs(
        Warehouse(spark, out_dir),
        log.filter(F.col("run_date") == run_date) if run_date else log,
    )
    return current.withColumn("runs", F.size("run_dates").cast("bigint")).drop(
        "run_dates"
    )
