"""Stages of the daily update, each incrementally processing the rows written since the last completed update.

All commits of an update share its label, so the commits after that label are exactly a table's changes, whichever job
made them. The first update, and any update after a table was fully overwritten, fall back to a full refresh.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.models.scoring import get_latest_models
from pricepanel.models.settings import MODEL_TYPES
from pricepanel.operators.changes import (
    content_digest,
    reconcile,
    revised_closes,
    since_first_of,
    unpublished_runs,
)
from pricepanel.operators.evaluation import (
    actuals,
    compute_daily_errors,
    forecasts_ahead,
)
from pricepanel.operators.features import FeatureSet, feature_rows
from pricepanel.operators.series import last_rows
from pricepanel.plans import stages
from pricepanel.session import materialize
from pricepanel.sources.paths import glob_paths
from pricepanel.sources.schemas import FORECAST_KEY, INPUT_SCHEMAS, STOCK_DAY_KEY
from pricepanel.sources.warehouse import Warehouse, read_input, merge_with_stored
from pricepanel.streaming.feeds import build_batch_date_filter
from pricepanel.streaming.state import LookbackContext

JOB = "update"


class DailyUpdatePipeline:
    """A single warehouse update from the input batch in ``data_dir``. Call its stages in the order they are defined."""

    def __init__(self, store: Warehouse, data_dir: str, features: FeatureSet):
        self._store = store
        self._data_dir = data_dir
        self._features = features
        self._tails = store.table(
            "state/last_feature_closes", INPUT_SCHEMAS["raw_prices"]
        )
        self._performance = stages.performance_history(store)

        completed = [
            commit.label
            for commit in self._performance.commits()
            if commit.label.startswith(f"{JOB}-")
        ]
        self._previous = completed[-1] if completed and self._tails.exists() else None
        revisions_digest = content_digest(
            read_input(store.spark, data_dir, "price_revisions").distinct()
        )
        self._given_log = self._given_log_digest()
        self._label = f"{JOB}-{len(completed) + 1}-{revisions_digest}-{self._given_log}"

    def merge_prices(self) -> DataFrame:
        """Upsert the revisions into ``raw_prices`` and return that table."""
        self._prices = stages.merge_revisions(self._store, self._data_dir, self._label)
        self._changed = self._store.raw_prices.written_since(self._previous)
        batch, full_refresh = (
            (self._prices, True) if self._changed is None else (self._changed, False)
        )
        self._near = LookbackContext(
            self._store, JOB, batch, self._features.lookback, self._label, full_refresh
        )
        return self._prices

    def refresh_features(self) -> None:
        """Refresh ``features`` and the state table of each stock's latest rows, which seed the forecasts."""
        store, features = self._store, self._features
        if self._changed is None or set(store.features.read().columns[3:]) != set(
            features.names
        ):
            rows = feature_rows(self._prices, features).sortWithinPartitions(
                "trade_date"
            )
            stages.rebuild_features(store, rows, self._label)
        else:
            closes = materialize(self._near.of(self._prices).drop("first_day"))
            revised = closes.join(self._changed, STOCK_DAY_KEY, "left_semi")
            stages.revise_features(store, closes, revised, features, self._label)

        rows = store.features.read().select(self._tails.read().columns)
        if (changed := store.features.written_since(self._previous)) is not None:
            rows = revised_closes(
                self._tails.read(),
                _filter_by_stock_days(
                    rows, changed, build_batch_date_filter(changed, "trade_date")
                ),
            )
        self._tails.replace(last_rows(rows, max(features.lookback, 1)), self._label)

    def forecast(self, horizon: int) -> DataFrame:
        """Log and return the forecast run for the latest price date, and record any skipped forecasts."""
        last_dates = self._near.last_dates()
        run_date = F.lit(last_dates.agg(F.max("last_date")).first()[0]).cast("date")
        saved_models = read_input(self._store.spark, self._data_dir, "saved_models")
        run = stages.generate_run_forecasts(
            self._tails.read(),
            get_latest_models(saved_models),
            run_date,
            horizon,
            self._features,
        )
        run = stages.log_forecasts(self._store, self._data_dir, run, self._label)
        stages.write_skipped_forecasts(
            self._store, last_dates, saved_models, run, MODEL_TYPES, self._label
        )
        return run

    def publish(self) -> DataFrame:
        """Publish new and corrected runs, and return ``current_forecasts``.

        The input log is compared with the published runs only if its files have changed since the previous update.
        """
        store = self._store
        log_changes = store.forecast_log.written_since(self._previous)
        if log_changes is not None and self._previous.endswith(self._given_log):
            columns = stages.forecast_history(store).read().columns
            runs = (
                store.forecast_log.read()
                .filter(build_batch_date_filter(log_changes, "run_date"))
                .select(columns)
            )
        else:
            log = merge_with_stored(
                read_input(store.spark, self._data_dir, "forecast_log"),
                store,
                "forecast_log",
            )
            runs = unpublished_runs(log, stages.forecast_history(store).read())
        return stages.publish_runs(store, runs, self._label)

    def score(self) -> None:
        """Upsert error metrics for days with a new close or forecast, and retract stale metrics of corrected runs."""
        history = stages.forecast_history(self._store)
        log, prices, stored = history.read(), self._prices, self._performance.read()
        published = history.written_since(self._previous)
        if self._changed is not None and published is not None:
            superseded = self._performance.read().filter(
                build_batch_date_filter(published, "run_date")
            )
            price_keys, forecast_keys, score_keys = (
                df.select(STOCK_DAY_KEY)
                for df in (self._changed, published, superseded)
            )
            affected_keys = materialize(
                price_keys.union(forecast_keys).union(score_keys).distinct()
            )
            date_filter = build_batch_date_filter(affected_keys, "trade_date")
            log, prices, stored = (
                _filter_by_stock_days(df, affected_keys, date_filter)
                for df in (log, prices, stored)
            )
        else:
            prices = since_first_of(prices, log)
        errors = compute_daily_errors(
            forecasts_ahead(log).join(actuals(prices), STOCK_DAY_KEY)
        )
        self._performance.upsert(reconcile(errors, stored, FORECAST_KEY), self._label)

    def _given_log_digest(self) -> str:
        """Hash the input forecast log's file paths, sizes and modification times without opening the files."""
        spark = self._store.spark
        names = [
            "forecast_log.parquet",
            *["forecast_log"] * (self._data_dir != self._store.folder),
        ]
        if not (
            paths := [
                path
                for name in names
                for path in glob_paths(spark, f"{self._data_dir}/{name}")
            ]
        ):
            return "none"
        return content_digest(
            spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
                "content"
            )
        )


def _filter_by_stock_days(
    rows: DataFrame, days: DataFrame, date_filter: Column
) -> DataFrame:
    return rows.filter(date_filter).join(days, STOCK_DAY_KEY, "left_semi")
