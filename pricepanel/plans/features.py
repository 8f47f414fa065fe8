"""Jobs for feature engineering and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricepanel.defaults import FEATURE_NAMES, FORECAST_HORIZON
from pricepanel.operators.changes import revised_closes, winning_revisions
from pricepanel.operators.features import (
    FeatureSet,
    add_features,
    feature_rows,
    build_tick_features,
)
from pricepanel.operators.series import daily_closes
from pricepanel.operators.splits import fold_members, mark_holdout, separate_holdout
from pricepanel.plans.stages import applied_revisions, rebuild_features, revise_features
from pricepanel.session import materialize
from pricepanel.sources.schemas import STOCK_DAY_KEY
from pricepanel.sources.warehouse import Warehouse, read_input

EXPLORED_FEATURES = (
    "close_lag_1",
    "close_lag_2",
    "close_lag_5",
    "close_ma_5",
    "close_ma_10",
)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Overwrite ``features`` with the close and the requested features per stock and day, dropping incomplete rows."""
    features = FeatureSet(feature_names)
    rows = feature_rows(read_input(spark, data_dir, "raw_prices"), features)
    return rebuild_features(Warehouse(spark, out_dir), rows)


def configured_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str] = EXPLORED_FEATURES
) -> DataFrame:
    """Preview the requested features for every stock and day, with nulls where a feature cannot be computed."""
    features = FeatureSet(feature_names)
    rows = add_features(
        daily_closes(read_input(spark, data_dir, "raw_prices")), features
    )
    return rows.select("stock", "trade_date", "close_price", *features.names)


def refresh_changed_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    """Incrementally update ``features`` from the price revisions, writing and returning only the changed rows.

    If the table does not exist yet, it is first built from the unrevised prices. Applied revisions are
    persisted, so batches are cumulative and can arrive in any order.
    """
    features = FeatureSet(feature_names)
    store = Warehouse(spark, out_dir)
    prices, incoming = (
        read_input(spark, data_dir, name) for name in ("raw_prices", "price_revisions")
    )
    if not store.features.exists():
        rebuild_features(store, feature_rows(prices, features))
    applied = (
        applied_revisions(store)
        .read()
        .join(incoming.select("stock").distinct(), "stock", "left_semi")
    )
    revisions = materialize(winning_revisions(incoming.unionByName(applied)))
    changes = revise_features(
        store, revised_closes(daily_closes(prices), revisions), revisions, features
    )
    return changes.select(
        *STOCK_DAY_KEY, "outcome", "close_price", *features.lags, *features.averages
    )


def tick_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and moving-average features per tick, handling data skew across stocks."""
    return build_tick_features(read_input(spark, data_dir, "price_ticks"))


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign feature rows to the train or test set of each expanding-window cross-validation fold."""
    return fold_members(feature_rows(read_input(spark, data_dir, "raw_prices")), folds)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Assign each stock's last ``horizon`` feature rows to the test set and the rest to the training set.

    Overwrites ``holdout`` and the derived ``train_inputs``, ``test_inputs``, ``train_target`` and ``test_target``.
    """
    store = Warehouse(spark, out_dir)
    holdout = store.table("holdout").replace(
        mark_holdout(feature_rows(read_input(spark, data_dir, "raw_prices")), horizon)
    )
    store.replace_tables(separate_holdout(holdout)._asdict())
    return holdout.select(
        "stock", "trade_date", "close_price", "rows_from_end", "split_role"
    )
