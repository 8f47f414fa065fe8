"""Tests for batch job output in the warehouse, including reruns, crash recovery and chained jobs."""

import csv
import glob
import itertools
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricepanel.__main__ import build_parser
from pricepanel.jobs import JOBS
from pricepanel.operators.features import feature_rows
from pricepanel.plans import (
    exploration,
    features,
    forecasts,
    forecasts_sql,
    governance,
    governance_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    refresh,
)
from pricepanel.plans.features_sql import BUILD_FEATURE_TABLE
from pricepanel.sources.csv_files import parse_price_files
from pricepanel.sources.text_files import read_files
from pricepanel.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, by_stock, run_sql, to_tuples
from tests.market import (
    LAST_DAY,
    NOON,
    generate_dirty_tables,
    day,
    series,
    walk,
    weekdays,
)

TABLES = generate_dirty_tables(seed=7)


@pytest.fixture
def store(spark, out_dir):
    return Warehouse(spark, out_dir)


def read_csv_rows(table):
    """Return the distinct headers and the records of the table's latest commit, using a standard CSV reader."""
    headers, records = set(), []
    for path in glob.glob(f"{table.commits()[-1].path.removeprefix('file:')}/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        headers.add(tuple(header))
        records += rows
    return headers, records


def test_ingest_writes_csv_and_overwrites_on_rerun(spark, awkward_market, store):
    all_rows = ingestion.ingest_daily_prices(
        spark, awkward_market, store.folder
    ).collect()
    ingestion.ingest_daily_prices(spark, awkward_market, store.folder, period_days=3)
    recent_rows = [row for row in all_rows if row.trade_date > day(-2)]
    headers, records = read_csv_rows(store.raw_prices_csv)
    assert (
        headers == {("DATE", "STOCK", "CLOSE")} and len(records) == len(recent_rows) > 0
    )
    assert_rows_equal(store.raw_prices_csv.read(), recent_rows)


def test_file_load_is_idempotent_and_quarantines_malformed_lines(
    spark, make_market, store
):
    data_dir = make_market(
        csv_files=[
            (
                1,
                "raw",
                "a.csv",
                "Close,Date,Stock\r\n1.5,2021-03-17,A\r\n\r\n1,5,2021-03-17,A\n",
            )
        ]
    )
    for _ in range(2):
        ingestion.load_price_files(spark, data_dir, store.folder)
    assert_rows_equal(store.table("loaded_prices").read(), [(1, 2, LAST_DAY, "A", 1.5)])
    assert_rows_equal(
        store.table("quarantined_prices").read(),
        [(1, 4, "bad_fields", "1,5,2021-03-17,A")],
    )


def test_parses_price_files_from_plain_directory(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        ",Date,Stock,Close\n0,2021-03-17 00:00:00-03:00,A,nan"
    )
    [row] = parse_price_files(read_files(spark, str(tmp_path))).collect()
    assert row.file_id.endswith("/prices.csv") and row[1:6] == (
        2,
        "ok",
        LAST_DAY,
        "A",
        None,
    )


def test_reads_prices_from_single_csv_file(spark, tmp_path):
    lines = [
        ",Stock,Date,Close",
        "0,A,2021-03-15 00:00:00-03:00,1.5",
        "1,A,2021-03-16,",
        "2,A,2021-03-17,nan",
    ]
    (tmp_path / "raw_prices.csv").write_text("\n".join(lines))
    features_df = features.configured_features(spark, str(tmp_path), ["close_lag_1"])
    assert_rows_equal(
        features_df,
        [
            ("A", day(-2), 1.5, None),
            ("A", day(-1), None, 1.5),
            ("A", day(0), None, None),
        ],
    )


def test_feedback_log_appends_each_delivery_once_as_standard_csv(
    spark, awkward_market, make_market, store
):
    first_dir, second_dir = (
        make_market(feedback_notes=TABLES["feedback_notes"][offset::2])
        for offset in (0, 1)
    )
    for data_dir, delivery_id in (
        (first_dir, "one"),
        (first_dir, "one"),
        (second_dir, "two"),
    ):
        log_df = ingestion.append_feedback_log(
            spark, data_dir, store.folder, delivery_id
        )
    assert_rows_equal(
        log_df, run_sql(awkward_market, ingestion_sql.APPEND_FEEDBACK_LOG)
    )
    headers, records = read_csv_rows(store.feedback_log)
    assert headers == {("Date", "Feedback")}
    assert sorted(text for _, text in records) == sorted(
        text for _, text in TABLES["feedback_notes"][1::2] if text
    )


def test_feedback_log_round_trips_special_characters(spark, make_market):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product('a,"\\\r\n \0#', repeat=length)
    ]
    notes = [(NOON, text) for text in texts]
    assert_rows_equal(
        ingestion.append_feedback_log(spark, make_market(feedback_notes=notes)), notes
    )


def test_revision_merge_is_order_independent_and_recovers_from_crash(
    spark, awkward_market, make_market, store, crash_while_writing
):
    batch_dirs = [
        make_market(
            raw_prices=TABLES["raw_prices"],
            price_revisions=TABLES["price_revisions"][i::3],
        )
        for i in range(3)
    ]
    with crash_while_writing("raw_prices", spare=1):
        ingestion.merge_price_revisions(spark, batch_dirs[0], store.folder)
    assert store.raw_prices.read().filter("revision_id IS NOT NULL").isEmpty()
    for i in (2, 0, 1, 2):
        merged_df = ingestion.merge_price_revisions(spark, batch_dirs[i], store.folder)
    assert_rows_equal(
        merged_df.drop("outcome"),
        run_sql(awkward_market, ingestion_sql.MERGE_PRICE_REVISIONS).drop_columns(
            "outcome"
        ),
    )


def test_incremental_feature_refresh_matches_rebuild_and_is_idempotent(
    spark, awkward_market, store
):
    assert not features.refresh_changed_features(
        spark, awkward_market, store.folder
    ).isEmpty()
    assert features.refresh_changed_features(
        spark, awkward_market, store.folder
    ).isEmpty()
    assert_rows_equal(
        store.features.read(),
        feature_rows(ingestion.merge_price_revisions(spark, awkward_market)),
        tolerance=0,
    )


def test_holdout_split_separates_features_from_target(spark, make_market, store):
    features.holdout_split(
        spark, make_market(raw_prices=series("A", walk(13, 1))), store.folder
    )
    splits = {
        name: store.table(name).read()
        for name in ("train_inputs", "test_inputs", "train_target", "test_target")
    }
    for name, df in splits.items():
        assert ("close_price" in df.columns, len(df.columns)) == (
            (True, 3) if name.endswith("target") else (False, 11)
        )
        assert sorted(row.trade_date for row in df.collect()) == (
            weekdays(7) if name.startswith("test") else weekdays(10)[:3]
        )


def make_constant_model(model_id, stock, model_type, prediction):
    return model_id, stock, model_type, prediction, 1.0, [(0, 0, None, None, None, 0.0)]


def test_forecast_run_overwrites_only_its_own_rows_and_reports_skips(
    spark, make_market, store
):
    prices = (
        series("A.SA", walk(9, 1))
        + series("B.SA", walk(9, 2))
        + series("SHORT.SA", walk(5, 3))
    )

    def run_forecast(prediction, **options):
        model_keys = (
            ("A.SA", "xgb"),
            ("A.SA", "et"),
            ("B.SA", "xgb"),
            ("SHORT.SA", "et"),
        )
        models = [
            make_constant_model(model_id, *key, prediction)
            for model_id, key in enumerate(model_keys)
        ]
        return forecasts.forecast_with_saved_models(
            spark,
            make_market(raw_prices=prices, saved_models=models),
            store.folder,
            **options,
        )

    assert (
        run_forecast(0.0, write=False).count() == 18 and not store.forecast_log.exists()
    )
    run_forecast(1.0, run_date=day(-1))
    run_forecast(2.0)
    run_forecast(3.0)
    skipped = [
        ("B.SA", "ET", "no_model"),
        ("SHORT.SA", "XGB", "no_model"),
        ("SHORT.SA", "ET", "short_history"),
    ]
    assert_rows_equal(store.table("skipped_forecasts").read(), skipped)
    assert run_forecast(4.0, symbol="a", model_type="et").count() == 6
    log_rows = store.forecast_log.read().collect()
    assert Counter((row.run_date, row.forecast) for row in log_rows) == {
        (day(-1), 1.0): 18,
        (LAST_DAY, 3.0): 12,
        (LAST_DAY, 4.0): 6,
    }
    assert len({row.forecast_id for row in log_rows}) == len(log_rows)


def test_reports_stocks_without_usable_production_model(spark, make_market, store):
    stages = {
        "OK": ("Production", 1),
        "STAGED": ("Staging", 1),
        "LOST": ("Production", 2),
        "SHORT": ("Production", 1),
    }
    data_dir = make_market(
        raw_prices=[
            row
            for stock in (*stages, "NEW")
            for row in series(stock, walk(4 if stock == "SHORT" else 9, 1))
        ],
        model_versions=[
            (stock, "inference", stock, 1, stage, NOON, model_id, [], [])
            for stock, (stage, model_id) in stages.items()
        ],
        saved_models=[make_constant_model(1, "OK", "xgb", 1.0)],
    )
    forecasts.forecast_with_production_models(spark, data_dir, store.folder)
    reasons = {
        "STAGED": "no_production",
        "NEW": "no_production",
        "LOST": "model_missing",
        "SHORT": "short_history",
    }
    assert_rows_equal(store.table("unserved_stocks").read(), reasons.items())


def test_forecast_publishing_is_order_independent_and_idempotent(
    spark, make_market, store
):
    log_rows = [
        row for row in TABLES["forecast_log"] if row[-1] in (day(-4), day(-2), day(-1))
    ]
    data_dir = make_market(forecast_log=log_rows)
    for offset in (-2, -1, -4, -2):
        current_df = forecasts.publish_current_forecasts(
            spark, data_dir, store.folder, day(offset)
        )
    assert_rows_equal(
        current_df, run_sql(data_dir, forecasts_sql.PUBLISH_CURRENT_FORECASTS)
    )
    assert store.partitioned("forecast_history", "run_date").read().count() == len(
        log_rows
    )


def test_daily_evaluation_logs_each_score_once(spark, awkward_market, store):
    expected = run_sql(awkward_market, monitoring_sql.DAILY_FORECAST_EVALUATION)
    stock, model_type = next(
        row[:2] for row in to_tuples(expected) if row[0].endswith(".SA")
    )
    single_model_df = monitoring.daily_forecast_evaluation(
        spark,
        awkward_market,
        store.folder,
        model_type.lower(),
        stock.removesuffix(".SA").lower(),
    )
    assert_rows_equal(
        single_model_df,
        [row for row in to_tuples(expected) if row[:2] == (stock, model_type)],
    )
    for _ in range(2):
        monitoring.daily_forecast_evaluation(spark, awkward_market, store.folder)
    log_df = store.table("daily_performance").read()
    assert_rows_equal(log_df.drop("logged_at"), expected)
    assert log_df.select("logged_at").distinct().count() == 2
    assert_rows_equal(
        store.table("unscored_forecasts").read(),
        run_sql(awkward_market, monitoring_sql.MISSING_FORECASTS),
    )


def test_backfill_rerun_writes_no_rows(spark, small_market, store):
    first_df, second_df = (
        monitoring.backfill_performance_log(spark, small_market, store.folder)
        for _ in range(2)
    )
    assert_rows_equal(second_df, first_df)
    assert spark.read.parquet(
        store.table("performance_history").commits()[-1].path
    ).isEmpty()


def collect_version_stages(versions):
    return {
        tuple(row[:3]): row[3]
        for row in to_tuples(
            versions.select(["registry", "stock", "version_no", "current_stage"])
        )
    }


def test_champion_challenger_updates_only_compared_versions(
    spark, awkward_market, store
):
    expected = collect_version_stages(run_sql(awkward_market, "FROM model_versions"))
    for result in governance.champion_challenger(
        spark, awkward_market, store.folder
    ).collect():
        expected["validation", result.stock, result.challenger_version] = (
            result.challenger_stage
        )
        if result.champion_version is not None:
            expected["validation", result.stock, result.champion_version] = (
                result.champion_stage
            )
    assert collect_version_stages(store.model_versions.read()) == expected


def test_deployment_is_atomic_and_idempotent(
    spark, small_market, store, crash_while_writing
):
    with crash_while_writing("model_versions", spare=1):
        governance.deploy_validated_models(spark, small_market, store.folder)
    assert collect_version_stages(
        store.model_versions.read()
    ) == collect_version_stages(run_sql(small_market, "FROM model_versions"))
    first_df, second_df = (
        governance.deploy_validated_models(spark, small_market, store.folder)
        for _ in range(2)
    )
    assert_rows_equal(
        first_df, run_sql(small_market, governance_sql.DEPLOY_VALIDATED_MODELS)
    )
    assert_rows_equal(
        second_df,
        [
            (stock, version, stage, stage, None)
            for stock, version, _, stage, _ in to_tuples(first_df)
        ],
    )


def test_retraining_registers_one_production_version_per_stock(
    spark, awkward_market, store, crash_while_writing
):
    with crash_while_writing("model_versions", spare=1):
        governance.train_and_register(spark, awkward_market, store.folder)
    report = governance.train_and_register(
        spark, awkward_market, store.folder
    ).collect()

    history = by_stock(awkward_market, BUILD_FEATURE_TABLE)
    prior_versions = [
        (row[2], row[3], row[4])
        for row in TABLES["model_versions"]
        if row[1] == "inference"
    ]

    def get_max_version(stock, stage=None):
        return max(
            (
                version
                for symbol, version, old_stage in prior_versions
                if symbol == stock and stage in (None, old_stage)
            ),
            default=0,
        )

    expected = [
        (
            stock,
            version,
            old_stage,
            (
                "Archived"
                if stock in history and version == get_max_version(stock, "Production")
                else old_stage
            ),
            None,
        )
        for stock, version, old_stage in prior_versions
    ]
    expected += [
        (stock, get_max_version(stock) + 1, None, "Production", len(rows))
        for stock, rows in history.items()
    ]
    assert_rows_equal([row[:5] for row in report], expected)
    stddev_by_stock = dict(
        to_tuples(
            run_sql(
                awkward_market,
                f"SELECT stock, stddev_pop(close_price) FROM ({BUILD_FEATURE_TABLE}) GROUP BY stock",
            )
        )
    )
    assert all(
        row.train_rmse <= stddev_by_stock[row.stock] + 0.01
        for row in report
        if row.previous_stage is None
    )

    models_df = store.saved_models.read()
    assert (
        models_df.join(store.model_versions.read(), ["model_id", "stock"]).count()
        == models_df.count()
        == len(history)
    )
    assert governance.train_and_register(
        spark, awkward_market, store.folder
    ).count() == len(expected)
    assert store.keyed(
        "training_curves", ("run_id", "rounds")
    ).read().count() == 40 * len(history)


@pytest.fixture
def feed(make_market):
    history_lengths = {"LONG.SA": 40, "SIX.SA": 6, "FIVE.SA": 5, "UNWATCHED.SA": 20}
    quotes = [
        (stock, NOON.combine(date, NOON.time()), -180, close)
        for stock, num_days in history_lengths.items()
        for date, _, close in series(stock, walk(num_days, num_days))
    ]
    ticks = [(tick_id, *quote, quote[1]) for tick_id, quote in enumerate(quotes)]
    return make_market(
        price_ticks=ticks,
        watchlist=[(stock, None) for stock in list(history_lengths)[:3]],
    )


def test_full_refresh_supports_changing_features_and_horizon(spark, feed, store):
    for feature_names, horizon, num_stocks, num_days in (
        (["CLOSE_LAG_4", "close_ma_7"], 10, 1, 7),
        (["day_of_week"], 4, 3, 3),
    ):
        options = {"feature_names": feature_names, "horizon": horizon}
        columns = ["stock", "model_type", "trade_date", "forecast"]
        refreshed_df = refresh.full_refresh(
            spark, feed, store.folder, **options
        ).select(columns)
        assert refreshed_df.count() == num_stocks * 2 * num_days
        assert store.features.read().columns[3:] == [
            name.lower() for name in feature_names
        ]
        recomputed_df = forecasts.forecast_with_saved_models(
            spark, store.folder, write=False, **options
        )
        assert_rows_equal(recomputed_df.select(columns), refreshed_df, tolerance=0)


def test_cli_options_match_job_signature():
    cli_args = "--data-dir in --no-write --run-date 2021-03-17 --horizon 9 --feature-names month close_lag_1"
    options = build_parser().parse_args(
        ["forecast_with_saved_models", *cli_args.split()]
    )
    assert (options.write, options.run_date, options.horizon) == (False, LAST_DAY, 9)
    assert options.feature_names == ["month", "close_lag_1"]
    assert all(name in build_parser().format_help() for name in JOBS)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("forecast_with_saved_models", {"model_type": ""}),
        ("forecast_with_saved_models", {"ma_mode": "weighted"}),
        ("forecast_with_pooled_models", {"model_type": "lgb"}),
        ("daily_forecast_evaluation", {"model_type": "lgb"}),
        ("build_feature_table", {"feature_names": ["close_lag_0"]}),
        ("configured_features", {"feature_names": ["CLOSE_MA_-2"]}),
        ("configured_features", {"feature_names": ["close_ma"]}),
        ("configured_features", {"feature_names": []}),
        ("dashboard_series", {"short": 2.5}),
        ("dashboard_series", {"short": 20, "long": 10}),
    ],
)
def test_invalid_arguments_fail_fast(job, options):
    with pytest.raises(ValueError):
        JOBS[job](None, "nowhere", **options)


def test_data_quality_report_validates_schema(spark, tmp_path):
    pq.write_table(
        pa.table({"trade_date": ["2021-03-17"], "stock": ["A"]}),
        tmp_path / "raw_prices.parquet",
    )
    with pytest.raises(
        ValueError,
        match="trade_date should be date but is string; close_price should be double but is absent",
    ):
        exploration.data_quality_report(spark, str(tmp_path))
