"""Tests that the evening update runs incrementally and matches a full rebuild."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricepanel.operators.evaluation import (
    compute_daily_errors,
    join_forecasts_to_actuals,
)
from pricepanel.operators.features import feature_rows
from pricepanel.plans import evening, forecasts, ingestion, refresh, stages
from pricepanel.sources.tables import Table
from pricepanel.sources.warehouse import Warehouse, read_input
from tests.comparing import assert_rows_equal
from tests.market import TABLE_SCHEMAS, NOON, day, series, walk, weekdays

DAYS = weekdays(300)
LOG = [
    (i, date, "A", 20.0 + i, "XGB", run_date)
    for i, (run_date, date) in enumerate(zip(DAYS[-13:], DAYS[-12:]))
]
# A single split on the latest close makes forecasts based on a stale close detectable.
NODES = [
    (0, 0, "close_lag_1", 50.0, 1.0, None),
    (0, 1, None, None, None, 40.0),
    (0, 2, None, None, None, 80.0),
]
MODELS = [(i, stock, "xgb", 0.0, 1.0, NODES) for i, stock in enumerate("AB")]


@pytest.fixture
def folder(make_market):
    prices = [
        row
        for i, stock in enumerate("ABC")
        for row in series(stock, walk(len(DAYS), i))
    ]
    return make_market(raw_prices=prices, saved_models=MODELS, forecast_log=LOG)


def write_input_table(folder, name, rows):
    columns = TABLE_SCHEMAS[name]
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def assert_matches_full_rebuild(spark, folder, result_df):
    warehouse = Warehouse(spark, folder)
    prices_df = warehouse.raw_prices.read()
    forecast_log_df = read_input(spark, folder, "forecast_log")
    assert_rows_equal(warehouse.features.read(), feature_rows(prices_df), tolerance=0)
    assert_rows_equal(
        stages.performance_history(warehouse).read(),
        compute_daily_errors(join_forecasts_to_actuals(forecast_log_df, prices_df)),
        tolerance=0,
    )
    columns = ["stock", "model_type", "trade_date", "forecast", "run_date"]
    expected_df = forecasts.forecast_with_saved_models(spark, folder, write=False)
    assert_rows_equal(
        result_df.filter("is_new").select(columns),
        expected_df.select(columns),
        tolerance=0,
    )


def test_single_day_batch_is_processed_incrementally(spark, folder, monkeypatch):
    refresh.daily_update(spark, folder, folder)
    input_row_counts = {}

    def track_input_row_count(module, name, arg_index):
        original = getattr(module, name)

        def wrapper(*args):
            input_row_counts[name] = args[arg_index].count()
            return original(*args)

        monkeypatch.setattr(module, name, wrapper)

    for name in (
        "forecasts_ahead",
        "actuals",
        "last_rows",
        "unpublished_runs",
        "feature_rows",
    ):
        track_input_row_count(evening, name, 0)
    for name in ("revise_features", "publish_runs"):
        track_input_row_count(stages, name, 1)
    write_input_table(
        folder,
        "price_revisions",
        [(1, NOON, day(1), "A", 60.0), (2, NOON, day(1), "C", 7.0)],
    )
    result_df = refresh.daily_update(spark, folder, folder)
    assert input_row_counts == {
        "revise_features": 2 * (3 + 1),
        "last_rows": 3 * 3 + 2,
        "publish_runs": 2 * 6,
        # The new run's forecasts, plus the previous run's forecasts for those dates.
        "forecasts_ahead": 2 * 6 + 2 * 6,
        "actuals": 2,
    }
    assert (
        spark.read.parquet(
            Warehouse(spark, folder).table("performance_history").commits()[-1].path
        ).count()
        == 1
    )
    assert_matches_full_rebuild(spark, folder, result_df)


def test_initial_scoring_skips_closes_before_first_forecast(spark, folder, monkeypatch):
    input_row_counts = []
    original_actuals = evening.actuals
    monkeypatch.setattr(
        evening,
        "actuals",
        lambda prices_df: input_row_counts.append(prices_df.count())
        or original_actuals(prices_df),
    )
    assert_matches_full_rebuild(
        spark, folder, refresh.daily_update(spark, folder, folder)
    )
    assert input_row_counts == [3 * len(LOG)]


def test_update_handles_late_revisions_deleted_forecasts_and_writes_from_other_jobs(
    spark, folder, monkeypatch, crash_while_writing
):
    monkeypatch.setattr(Table, "MIN_WRITES_TO_FOLD", 2)
    refresh.daily_update(spark, folder, folder)
    write_input_table(
        folder,
        "price_revisions",
        [(1, NOON, DAYS[-4], "A", 33.0), (2, NOON, day(0), "B", 70.0)],
    )
    ingestion.merge_price_revisions(spark, folder, folder)
    write_input_table(
        folder,
        "price_revisions",
        [(3, NOON, DAYS[5], "A", 1.0), (4, NOON, DAYS[-8], "A", 2.0)],
    )
    with crash_while_writing("current_forecasts"):
        refresh.daily_update(spark, folder, folder)

    write_input_table(
        folder,
        "price_revisions",
        [(5, NOON, day(1), "A", 21.0), (6, NOON, day(1), "NEW", 3.0)],
    )
    write_input_table(
        folder, "forecast_log", [(0, DAYS[-11], "B", 5.0, "ET", DAYS[-13]), *LOG[1:]]
    )
    assert_matches_full_rebuild(
        spark, folder, refresh.daily_update(spark, folder, folder)
    )
    assert Warehouse(spark, folder).raw_prices.superseded_folders()
