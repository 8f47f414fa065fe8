"""Model governance jobs that decide which model version serves each stock.

Jobs that modify the registry use the warehouse's ``model_versions`` table, initialized from the input.
Each run commits its changes atomically, so readers see a promotion and the matching archival together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.defaults import FORECAST_HORIZON
from pricepanel.models.samples import join_without_broadcast, collect_days_by_stock
from pricepanel.models.scoring import (
    MODEL_COLUMNS,
    compute_learning_curves,
    forecast_recursively,
)
from pricepanel.models.settings import (
    BACKTEST_SETTINGS,
    BOOSTED,
    REGISTRY_SETTINGS,
    boosting_parameter_columns,
    with_settings,
)
from pricepanel.models.training import fit_models
from pricepanel.operators import registry
from pricepanel.operators.bars import get_watchlist_stocks
from pricepanel.operators.changes import content_digest
from pricepanel.operators.evaluation import BACKTEST_KEY, clean_backtest_points
from pricepanel.operators.features import DEFAULT_FEATURES, feature_rows
from pricepanel.operators.forecasting import build_forecast_origins
from pricepanel.operators.registry import (
    INFERENCE,
    VALIDATION,
    filter_by_registry,
    run_id,
    run_metrics,
    run_params,
)
from pricepanel.operators.series import daily_closes, last_rows, max_subquery
from pricepanel.plans.stages import build_backtest_samples, save_models, score_backtest
from pricepanel.session import materialize
from pricepanel.sources.warehouse import Warehouse, read_input

STAGE_COLUMNS = ("stock", "version_no", "previous_stage", "current_stage")


def _read_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(read_input(spark, data_dir, "raw_prices"))


def _load_model_versions(store: Warehouse, data_dir: str) -> DataFrame:
    if not store.model_versions.exists():
        store.model_versions.replace(
            read_input(store.spark, data_dir, "model_versions")
        )
    return store.model_versions.read()


def _gated_metrics() -> Column:
    return run_metrics(
        {name.upper(): F.col(name) for name in ("mape", "rmse", "mae", "wape")}
    )


def sanity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each backtest meets the accuracy and forecast variability thresholds for staging its model."""
    points = clean_backtest_points(read_input(spark, data_dir, "backtest_points"))
    gate_results = registry.gate_backtests(
        points, _read_feature_history(spark, data_dir)
    )
    return gate_results.select(
        *BACKTEST_KEY, "mape", "forecast_std", "train_std", "is_valid"
    )


def replay_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate promotions by replaying the sanity gate and champion comparison over all past backtests."""
    return registry.replay_promotions(sanity_gate(spark, data_dir))


def production_model_lookup(
    spark: SparkSession,
    data_dir: str,
    parameters: Sequence[str] = registry.KNOWN_PARAMETERS,
) -> DataFrame:
    """Return each stock's Production version per registry, with the requested training parameters."""
    return registry.production_versions(
        read_input(spark, data_dir, "model_versions"), parameters
    )


def inference_readiness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist stock has exactly one loadable Production model for inference."""
    stocks = get_watchlist_stocks(read_input(spark, data_dir, "watchlist")).filter(
        F.col("stock") != ""
    )
    return registry.check_inference_readiness(
        stocks,
        read_input(spark, data_dir, "model_versions"),
        read_input(spark, data_dir, "saved_models"),
    )


def champion_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each stock's Staging and Production validation models and apply the resulting stage transitions."""
    store = Warehouse(spark, out_dir)
    versions = filter_by_registry(_load_model_versions(store, data_dir), VALIDATION)
    verdicts = registry.evaluate_challengers(versions)
    store.model_versions.upsert(registry.build_verdict_changes(versions, verdicts))
    return verdicts.drop("registry")


def deploy_validated_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each stock's latest boosted backtest, register it if valid, and promote it unless the champion is better.

    Returns the validation registry with previous and current stages. All candidates, including discarded
    ones, are written to ``deployment_candidates`` with their gate results. If ``backtest_report`` stored the
    tested model in ``data_dir``, it is saved and the new version references it.
    """
    store = Warehouse(spark, out_dir)
    points = read_input(spark, data_dir, "backtest_points")
    boosted_points = clean_backtest_points(
        points.filter(F.col("model_type") == BOOSTED.upper())
    )
    gate_results = registry.gate_backtests(
        boosted_points, _read_feature_history(spark, data_dir)
    )
    candidates = store.table("deployment_candidates").replace(
        last_rows(gate_results, 1, "training_date")
    )
    existing_versions = _load_model_versions(store, data_dir)
    valid_candidates = candidates.filter("is_valid").withColumn(
        "run_id", run_id(F.lit("backtest"), *BACKTEST_KEY)
    )
    valid_candidates = valid_candidates.join(
        existing_versions, ["stock", "run_id"], "left_anti"
    )
    parameters = {name: F.col(name) for name in ("model_type", "training_date")}
    models_table = Warehouse(spark, data_dir).table("backtest_models")
    if models_table.exists():
        models = (
            models_table.read()
            .hint("merge")
            .join(valid_candidates.select(*BACKTEST_KEY, "run_id"), list(BACKTEST_KEY))
        )
        saved_models = save_models(store, data_dir, models, F.col("run_id"))
        valid_candidates = valid_candidates.join(
            saved_models.select("run_id", "model_id", "settings"), "run_id", "left"
        )
        parameters = boosting_parameter_columns() | parameters
    else:
        valid_candidates = valid_candidates.withColumn(
            "model_id", F.lit(None).cast("bigint")
        )
    runs = valid_candidates.select(
        "run_id", "stock", "model_id", run_params(parameters), _gated_metrics()
    )
    store.model_versions.upsert(
        registry.build_registration_changes(
            existing_versions, runs, VALIDATION, must_win=True
        )
    )
    report = registry.build_stage_report(
        existing_versions, store.model_versions.read(), VALIDATION
    )
    return report.select(
        *STAGE_COLUMNS,
        F.when(F.col("previous_stage").isNull(), registry.logged_mape()).alias("mape"),
    )


def release_tested_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Backtest, validate and promote a new model per stock, then forecast with it without retraining.

    Returns each stock's test and forecast dates with its ``outcome``: discarded, outranked or promoted. Only
    promoted models produce forecasts. Writes the backtest to ``release_points`` and ``release_report``, all gate
    results to ``deployment_candidates`` and the forecasts to ``release_forecasts``. Restarts and reruns are
    idempotent for the same prices and horizon. A different horizon trains and tests a separate model.
    """
    store = Warehouse(spark, out_dir)
    closes = materialize(daily_closes(read_input(spark, data_dir, "raw_prices")))
    history = materialize(feature_rows(closes))
    label = f"release-{content_digest(closes)}-{horizon}"
    training_tasks = with_settings(
        build_backtest_samples(history, horizon, DEFAULT_FEATURES), [BACKTEST_SETTINGS]
    )
    fitted = fit_models(training_tasks).withColumns(
        {"training_date": max_subquery(closes), "run_id": run_id(F.lit(label), "stock")}
    )
    models = save_models(store, data_dir, fitted, F.col("run_id"), label)
    report = score_backtest(store, models, DEFAULT_FEATURES, "release", label)

    gate_results = registry.gate_backtests(
        clean_backtest_points(report.withColumnRenamed("price", "forecast")), history
    )
    evaluated_models = models.select("stock", "run_id", "model_id", "settings").join(
        gate_results, "stock", "left"
    )
    candidates = store.table("deployment_candidates").replace(evaluated_models, label)
    parameters = run_params(
        boosting_parameter_columns() | {"training_date": F.col("training_date")}
    )
    runs = candidates.filter("is_valid").select(
        "run_id", "stock", "model_id", parameters, _gated_metrics()
    )
    changes = registry.build_registration_changes(
        _load_model_versions(store, data_dir), runs, VALIDATION, must_win=True
    )
    versions = store.model_versions.upsert(changes, label).select(
        "run_id", "version_no", "current_stage", "model_id"
    )

    is_promoted = F.col("current_stage") == registry.PRODUCTION
    # Materialize the origins: they are used twice and require a full scan of the history.
    origins = materialize(build_forecast_origins(history, horizon))
    promoted_models = join_without_broadcast(
        models.select("stock", "model_id", *MODEL_COLUMNS),
        versions.filter(is_promoted),
        "model_id",
    )
    steps = forecast_recursively(
        join_without_broadcast(promoted_models, origins), "doubled"
    )
    forecasts = steps.select(
        "stock", "trade_date", "version_no", F.col("forecast").alias("price")
    )
    forecasts = (
        store.table("release_forecasts").replace(forecasts, label).drop("version_no")
    )

    forecast_dates = origins.select(
        "stock",
        F.explode("dates").alias("trade_date"),
        F.lit("Forecast").alias("class"),
    )
    daily_results = report.select(
        "stock", "trade_date", "class", "actual", "price"
    ).unionByName(
        forecast_dates.join(forecasts, ["stock", "trade_date"], "left"),
        allowMissingColumns=True,
    )
    outcome = (
        F.when(F.col("version_no").isNull(), "discarded")
        .when(is_promoted, "promoted")
        .otherwise("outranked")
    )
    verdicts = candidates.join(versions, "run_id", "left")
    return daily_results.join(
        verdicts.select("stock", "mape", outcome.alias("outcome"), "version_no"),
        "stock",
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Retrain each stock's inference model, promote it to Production and archive the version it replaces.

    Returns the inference registry with previous and current stages. Models are written to ``saved_models`` but are
    not selected by the daily forecast. Their error per boosting round is written to ``training_curves``. Each stock
    is registered once per ``run_name`` (default: the latest price date), so restarts create no duplicate versions.
    """
    store = Warehouse(spark, out_dir)
    prices = read_input(spark, data_dir, "raw_prices")
    existing_versions = _load_model_versions(store, data_dir)
    run_id_col = run_id(
        F.lit(INFERENCE), F.lit(run_name) if run_name else max_subquery(prices), "stock"
    )
    samples = (
        collect_days_by_stock(feature_rows(prices))
        .withColumn("run_id", run_id_col)
        .join(existing_versions, ["stock", "run_id"], "left_anti")
    )

    fitted = fit_models(with_settings(samples, [REGISTRY_SETTINGS]), keep_days=True)
    models = save_models(store, data_dir, fitted, F.col("run_id"))
    curves = store.keyed("training_curves", ("run_id", "rounds")).upsert(
        compute_learning_curves(models, ("run_id", "stock"))
    )

    final_metrics = curves.groupBy("run_id").agg(
        F.max("scored_rows").alias("train_rows"),
        F.max_by("rmse", "rounds").alias("train_rmse"),
    )
    runs = models.join(final_metrics, "run_id").select(
        "run_id",
        "stock",
        "model_id",
        run_params(boosting_parameter_columns() | {"train_rows": F.col("train_rows")}),
        run_metrics({"train_rmse": F.col("train_rmse")}),
    )
    store.model_versions.upsert(
        registry.build_registration_changes(
            existing_versions, runs, INFERENCE, must_win=False
        )
    )

    is_new = F.col("previous_stage").isNull()
    return registry.build_stage_report(
        existing_versions, store.model_versions.read(), INFERENCE
    ).select(
        *STAGE_COLUMNS,
        F.when(
            is_new, registry.last_logged_value("param", "train_rows").try_cast("bigint")
        ).alias("train_rows"),
        F.when(is_new, registry.last_logged_value("metric", "train_rmse")).alias(
            "train_rmse"
        ),
    )
