"""Model registry operations: validate backtests, register new versions and transition stages.

Functions that take ``versions`` expect the rows of the registry table. Those that return *changes*
return only the rows to upsert, with the same schema, so that a single write applies them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.defaults import MAPE_LIMIT, SPREAD_LIMIT
from pricepanel.functions.metrics import rounded_metrics
from pricepanel.functions.numbers import finite_or_null, sample_stddev
from pricepanel.operators.evaluation import BACKTEST_KEY
from pricepanel.operators.series import earlier, cumulative_frame

# Registry names and model version stages.
VALIDATION = "validation"
INFERENCE = "inference"
NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"

VERSION_KEY = ["registry", "stock", "version_no"]
KNOWN_PARAMETERS = ("max_depth", "learning_rate", "n_estimators")


def run_id(*parts: Column | str) -> Column:
    """Hash the identifying columns into a deterministic run ID that is stable across restarts."""
    return F.md5(F.concat_ws("\n", *parts))


def run_params(params: Mapping[str, Column]) -> Column:
    entries = (
        F.struct(
            F.lit(key).alias("param_key"), value.cast("string").alias("param_value")
        )
        for key, value in params.items()
    )
    return F.array(*entries).alias("run_params")


def run_metrics(metrics: Mapping[str, Column]) -> Column:
    entries = (
        F.struct(F.lit(key).alias("metric_key"), value.alias("metric_value"))
        for key, value in metrics.items()
    )
    return F.array(*entries).alias("run_metrics")


def last_logged_value(entry_type: str, key: str) -> Column:
    """Return the value of a version's last ``param`` or ``metric`` entry with the given key."""
    entries = F.filter(
        f"run_{entry_type}s", lambda entry: entry[f"{entry_type}_key"] == key
    )
    return F.try_element_at(entries, F.lit(-1))[f"{entry_type}_value"]


def logged_mape() -> Column:
    return finite_or_null(last_logged_value("metric", "MAPE"))


def _latest_in_stage(stage: str, value: Column | str) -> Column:
    """Aggregate to the ``value`` of the highest-numbered version in a stage, or null if the stage is empty."""
    return F.max_by(value, F.when(F.col("current_stage") == stage, F.col("version_no")))


def filter_by_registry(versions: DataFrame, registry: str) -> DataFrame:
    return versions.filter(F.col("registry") == registry)


def production_versions(
    versions: DataFrame, param_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest Production version's IDs and parameters per registry and stock, with a ``found`` flag."""
    return versions.groupBy("registry", "stock").agg(
        F.bool_or(F.col("current_stage") == PRODUCTION).alias("found"),
        *(
            _latest_in_stage(PRODUCTION, name).alias(name)
            for name in ("version_no", "run_id", "model_id")
        ),
        *(
            _latest_in_stage(PRODUCTION, last_logged_value("param", key)).alias(key)
            for key in param_keys
        ),
    )


def get_production_settings(versions: DataFrame) -> DataFrame:
    """Return the ``source_version`` and known parameters, as logged strings, of each stock's Production version."""
    production_df = production_versions(versions, KNOWN_PARAMETERS).filter("found")
    return production_df.select(
        "stock", F.col("version_no").alias("source_version"), *KNOWN_PARAMETERS
    )


def check_inference_readiness(
    stocks: DataFrame, versions: DataFrame, models: DataFrame
) -> DataFrame:
    """Return each stock's status: ``ready``, or the reason inference cannot load exactly one Production model."""
    registered_df = (
        filter_by_registry(versions, INFERENCE)
        .groupBy("stock")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("current_stage") == PRODUCTION).alias(
                "production_versions"
            ),
            _latest_in_stage(PRODUCTION, "model_id").alias("model_id"),
        )
    )
    # Unlike an outer join, a semi join drops null join keys before the shuffle, which avoids a skewed partition.
    loadable_df = registered_df.join(models, "model_id", "left_semi").select(
        "stock", F.lit(True).alias("loadable")
    )
    readiness_df = (
        stocks.join(registered_df, "stock", "left")
        .join(loadable_df, "stock", "left")
        .fillna(0, ["versions", "production_versions"])
    )
    status = (
        F.when(F.col("versions") == 0, "unregistered")
        .when(F.col("production_versions") == 0, "no_production")
        .when(F.col("loadable").isNull(), "model_missing")
        .when(F.col("production_versions") > 1, "several_production")
        .otherwise("ready")
    )
    return readiness_df.select(
        "stock", "versions", "production_versions", status.alias("status")
    )


def gate_backtests(
    points: DataFrame,
    history: DataFrame,
    mape_limit: float = MAPE_LIMIT,
    spread_limit: float = SPREAD_LIMIT,
) -> DataFrame:
    """Compute metrics and a validation result for each backtest from its valid ``points``.

    A backtest ``is_valid`` if its MAPE is below ``mape_limit`` and the standard deviation of its forecasts
    is positive but less than ``spread_limit`` times that of the ``history`` closes before its first day.
    """
    metrics_df = points.groupBy(*BACKTEST_KEY).agg(
        F.min("trade_date").alias("trade_date"),
        *rounded_metrics("mape", "rmse", "mae", "wape"),
        sample_stddev("forecast").alias("forecast_std"),
    )
    # As-of join via a union: each backtest sorts just before the close of its first day and takes the
    # running standard deviation. This avoids a many-to-many join between a stock's closes and backtests.
    asof_window = cumulative_frame(
        Window.partitionBy("stock").orderBy(
            "trade_date", F.asc_nulls_first("close_price")
        )
    )
    combined_df = metrics_df.unionByName(
        history.select("stock", "trade_date", "close_price"), allowMissingColumns=True
    )
    stats_df = combined_df.withColumn(
        "train_std", F.stddev_samp("close_price").over(asof_window)
    )
    forecast_std = F.col("forecast_std")
    is_valid = (
        (F.col("mape") < mape_limit)
        & (forecast_std > 0)
        & (forecast_std < spread_limit * F.col("train_std"))
    )
    return (
        stats_df.filter(F.col("close_price").isNull())
        .drop("trade_date", "close_price")
        .withColumn("is_valid", is_valid.eqNullSafe(True))
    )


def replay_promotions(gated_backtests: DataFrame) -> DataFrame:
    """Return the promotion outcome of each gated backtest, simulating deployment in training date order.

    The champion always has the lowest valid MAPE so far, so a running minimum replaces a sequential replay.
    """
    window = Window.partitionBy("stock", "model_type").orderBy("training_date")
    best_prior_mape = F.min(F.when(F.col("is_valid"), F.col("mape"))).over(
        earlier(window)
    )
    outcome = (
        F.when(~F.col("is_valid"), "discarded")
        .when(F.col("mape") > best_prior_mape, "outranked")
        .otherwise("promoted")
    )

    def get_champion_value(column):
        return F.last(
            F.when(F.col("outcome") == "promoted", F.col(column)), ignorenulls=True
        ).over(cumulative_frame(window))

    outcomes_df = gated_backtests.select(
        *BACKTEST_KEY, "mape", outcome.alias("outcome")
    )
    return outcomes_df.withColumns(
        {
            "champion_date": get_champion_value("training_date"),
            "champion_mape": get_champion_value("mape"),
        }
    )


def _summarize_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version number and the challenger and champion versions and MAPEs per registry and stock."""
    return versions.groupBy("registry", "stock").agg(
        F.max("version_no").alias("last_version"),
        _latest_in_stage(STAGING, "version_no").alias("challenger_version"),
        _latest_in_stage(STAGING, logged_mape()).alias("challenger_mape"),
        _latest_in_stage(PRODUCTION, "version_no").alias("champion_version"),
        _latest_in_stage(PRODUCTION, logged_mape()).alias("champion_mape"),
    )


def _challenger_wins(mape: Column) -> Column:
    """Return true if there is no champion, or if both MAPEs are non-null and the challenger's is no higher."""
    return F.col("champion_version").isNull() | (
        mape <= F.col("champion_mape")
    ).eqNullSafe(True)


def evaluate_challengers(versions: DataFrame) -> DataFrame:
    """Decide whether each stock's latest Staging version replaces its latest Production version."""
    is_promoted = F.col("promoted")
    has_champion = F.col("champion_version").isNotNull()
    challengers_df = (
        _summarize_versions(versions)
        .filter(F.col("challenger_version").isNotNull())
        .drop("last_version")
    )
    return challengers_df.withColumn(
        "promoted", _challenger_wins(F.col("challenger_mape"))
    ).withColumns(
        {
            "challenger_stage": F.when(is_promoted, PRODUCTION).otherwise(NO_STAGE),
            "champion_stage": F.when(
                has_champion, F.when(is_promoted, ARCHIVED).otherwise(PRODUCTION)
            ),
        }
    )


def _apply_stage_transitions(versions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the versions that match ``transitions``, with their updated ``current_stage``."""
    return (
        versions.drop("current_stage")
        .join(transitions, VERSION_KEY)
        .select(versions.columns)
    )


def build_verdict_changes(versions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build the changes that apply the results of ``evaluate_challengers``."""
    stage_updates = [
        F.struct(
            F.col(f"{role}_version").alias("version_no"),
            F.col(f"{role}_stage").alias("current_stage"),
        )
        for role in ("challenger", "champion")
    ]
    transitions = F.when(
        F.col("champion_stage") == ARCHIVED, F.array(*stage_updates)
    ).otherwise(F.array(stage_updates[0]))
    return _apply_stage_transitions(
        versions, verdicts.select("registry", "stock", F.inline(transitions))
    )


def build_registration_changes(
    versions: DataFrame, runs: DataFrame, registry: str, must_win: bool
) -> DataFrame:
    """Build the changes that register one run per stock as its next version and archive any replaced champion.

    ``runs`` has ``run_id``, ``stock``, ``model_id``, ``run_params`` and ``run_metrics``; runs that are
    already registered are skipped. With ``must_win``, a run is promoted to Production only if there is
    no champion or its logged MAPE is no higher than the champion's.
    """
    existing_df = filter_by_registry(versions, registry)
    is_promoted = _challenger_wins(logged_mape()) if must_win else F.lit(True)
    new_versions_df = (
        runs.join(existing_df, ["stock", "run_id"], "left_anti")
        .withColumn("registry", F.lit(registry))
        .join(_summarize_versions(existing_df), ["registry", "stock"], "left")
        .withColumns(
            {
                "version_no": F.coalesce("last_version", F.lit(0)) + 1,
                "current_stage": F.when(is_promoted, PRODUCTION).otherwise(NO_STAGE),
                "created_at": F.convert_timezone(
                    None, F.lit("UTC"), F.localtimestamp()
                ),
            }
        )
    )
    archived_df = new_versions_df.filter(F.col("current_stage") == PRODUCTION).select(
        "registry",
        "stock",
        F.col("champion_version").alias("version_no"),
        F.lit(ARCHIVED).alias("current_stage"),
    )
    return new_versions_df.select(versions.columns).unionByName(
        _apply_stage_transitions(existing_df, archived_df)
    )


def build_stage_report(
    old_versions: DataFrame, new_versions: DataFrame, registry: str
) -> DataFrame:
    """Return a registry's rows of ``new_versions`` with their ``previous_stage``, null for newly added versions."""
    previous_stages_df = old_versions.select(
        *VERSION_KEY, F.col("current_stage").alias("previous_stage")
    )
    return filter_by_registry(new_versions, registry).join(
        previous_stages_df, VERSION_KEY, "left"
    )
