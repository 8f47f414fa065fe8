"""Tests for price archive contents, partition pruning and partition overwrites."""

import datetime as dt
import glob
import math
from pathlib import Path

import pytest

from pricepanel.plans import exploration, features, ingestion, trading
from pricepanel.plans.archive import archive_price_history, score_archived_days
from pricepanel.plans.archive_sql import ARCHIVE_PRICE_HISTORY, SCORE_ARCHIVED_DAYS
from pricepanel.plans.common_sql import CLOSES
from pricepanel.plans.features_sql import BUILD_FEATURE_TABLE
from pricepanel.sources.archive import ArchiveTransaction, PriceArchive
from pricepanel.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, run_sql, to_tuples
from tests.market import NOON, series, walk, write_tables

FEBRUARY = dt.date(2021, 2, 1)
IN_JANUARY = dt.date(2021, 1, 13)
IN_FEBRUARY = dt.date(2021, 2, 10)
DISTINCT_CLOSES = f"WITH {CLOSES} SELECT trade_date, stock, close_price FROM closes"

# Prices from December 2020 to March 2021, plus one stock that was suspended for years.
PRICES = [
    *series("A", walk(70, 1)) * 2,
    *series("a", [*walk(30, 2), None, math.nan, math.inf, 0.0, -0.0, *walk(25, 3)]),
    *series("BACK", walk(2, 4), dt.date(2018, 5, 9)),
    *series("BACK", walk(3, 5), IN_FEBRUARY),
]
LOG = [
    (i, date, "A", 20.0, "xgb", date - dt.timedelta(1))
    for i, date in enumerate((IN_JANUARY, IN_FEBRUARY))
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"), raw_prices=PRICES, forecast_log=LOG
    )


def assert_archive_matches(archive, data_dir):
    expected = run_sql(data_dir, DISTINCT_CLOSES)
    assert_rows_equal(archive.prices().drop("month_start"), expected, tolerance=0)
    assert_rows_equal(archive.by_stock(), expected, tolerance=0)


def test_both_layouts_match_and_per_stock_jobs_avoid_shuffle(
    spark, data_dir, tmp_path, capsys
):
    out_dir = str(tmp_path / "trader's archive")
    archive_price_history(spark, data_dir, out_dir)
    archive = PriceArchive.open(spark, out_dir)
    assert_archive_matches(archive, data_dir)
    assert_rows_equal(
        archive.features().drop("month_start"), run_sql(data_dir, BUILD_FEATURE_TABLE)
    )

    for job in (
        features.configured_features,
        trading.crossover_signals,
        exploration.first_difference,
    ):
        job(spark, out_dir).explain()
        plan = capsys.readouterr().out
        assert "Window" in plan and "Exchange" not in plan
        assert_rows_equal(job(spark, out_dir), job(spark, data_dir), tolerance=0)

    totals_df = exploration.data_quality_report(spark, out_dir).filter("is_total")
    write_log_df = (
        Warehouse(spark, out_dir).table("write_log").read().drop("written_at")
    )
    assert to_tuples(write_log_df) == [("price_archive", 135, 3, 2)]
    assert to_tuples(
        totals_df.select("row_count", "missing_closes", "zero_closes")
    ) == [(135, 3, 2)]


def test_daily_reads_and_scoring_prune_month_partitions(spark, data_dir, out_dir):
    def corrupt_partitions_except(*months):
        for path in glob.glob(f"{out_dir}/price_archive/*/batch=*/*/*.parquet"):
            if not any(f"month_start={month}" in path for month in months):
                Path(path).write_bytes(b"deliberately corrupted for this test")

    archive_price_history(spark, data_dir, out_dir)
    archive = PriceArchive.open(spark, out_dir)
    expected_scores = to_tuples(run_sql(data_dir, f"{SCORE_ARCHIVED_DAYS} ORDER BY 3"))
    corrupt_partitions_except("2021-01-01", FEBRUARY)
    assert_rows_equal(score_archived_days(spark, data_dir, out_dir), expected_scores)

    corrupt_partitions_except(FEBRUARY)
    assert_rows_equal(
        score_archived_days(spark, data_dir, out_dir, IN_FEBRUARY), expected_scores[1:]
    )
    for read_day, sql in (
        (archive.prices_on, DISTINCT_CLOSES),
        (archive.features_on, BUILD_FEATURE_TABLE),
    ):
        assert_rows_equal(
            read_day(IN_FEBRUARY),
            run_sql(data_dir, f"FROM ({sql}) WHERE trade_date = '{IN_FEBRUARY}'"),
        )
        assert read_day(dt.date(2019, 1, 1)).isEmpty()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.prices_on(IN_JANUARY).collect()


def test_rearchiving_atomically_overwrites_only_the_affected_month(
    spark, data_dir, make_market, out_dir, crash_while_writing, monkeypatch
):
    manifest_before = to_tuples(
        archive_price_history(spark, data_dir, out_dir, buckets=3)
    )
    features_before_df = PriceArchive.open(spark, out_dir).features()
    corrected_rows = series("A", walk(4, 9), IN_FEBRUARY) + series(
        "BACK", walk(2, 5), IN_FEBRUARY
    )
    corrections_dir = make_market(raw_prices=corrected_rows)
    with crash_while_writing("manifest"):
        archive_price_history(spark, corrections_dir, out_dir)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="left as it was"
    ):
        original_write = ArchiveTransaction.write_prices
        patch.setattr(
            ArchiveTransaction,
            "write_prices",
            lambda *args: original_write(*args) | {"price_rows": 7},
        )
        archive_price_history(spark, corrections_dir, out_dir)
    assert_archive_matches(PriceArchive.open(spark, out_dir), data_dir)

    manifest_df = archive_price_history(spark, corrections_dir, out_dir)
    expected_dir = make_market(
        raw_prices=[row for row in PRICES if row[0].replace(day=1) != FEBRUARY]
        + corrected_rows
    )
    archive = PriceArchive.open(spark, out_dir)
    february_filter = f"month_start = '{FEBRUARY}'"
    assert_archive_matches(archive, expected_dir)
    february_manifest = to_tuples(
        run_sql(expected_dir, f"FROM ({ARCHIVE_PRICE_HISTORY}) WHERE {february_filter}")
    )
    assert_rows_equal(
        manifest_df,
        [row for row in manifest_before if row[0] != FEBRUARY] + february_manifest,
    )
    expected_features = run_sql(
        expected_dir, f"FROM ({BUILD_FEATURE_TABLE}) WHERE month = 2"
    )
    assert_rows_equal(
        archive.features([FEBRUARY]).drop("month_start"), expected_features
    )
    assert_rows_equal(
        *(
            df.filter(f"NOT {february_filter}")
            for df in (archive.features(), features_before_df)
        ),
        tolerance=0,
    )
    rewritten_partitions = glob.glob(
        f"{out_dir}/price_archive/by_stock/batch={archive.months[FEBRUARY]['batch']}/year=*"
    )
    assert [Path(path).name for path in rewritten_partitions] == ["year=2021"]
    with pytest.raises(ValueError, match="has 3 buckets"):
        archive_price_history(spark, corrections_dir, out_dir, buckets=4)


def test_single_month_lags_use_earlier_input_rows(spark, data_dir):
    expected = run_sql(
        data_dir, f"FROM ({ARCHIVE_PRICE_HISTORY}) WHERE month_start = '{FEBRUARY}'"
    )
    assert_rows_equal(
        archive_price_history(spark, data_dir, month=IN_FEBRUARY), expected
    )


def test_ingestion_write_metrics_match_quality_report(spark, make_market, out_dir):
    tick_prices = [1.0, 0.0, 0.0, 2.0, 3.0]
    ticks = [
        (i, "A", NOON - dt.timedelta(i // 2), 0, price, NOON)
        for i, price in enumerate(tick_prices)
    ]
    ingestion.ingest_daily_prices(
        spark, make_market(price_ticks=ticks * 2, watchlist=[("a", None)]), out_dir
    )
    totals_df = exploration.data_quality_report(spark, out_dir).filter("is_total")
    write_log_df = (
        Warehouse(spark, out_dir)
        .table("write_log")
        .read()
        .drop("table_name", "written_at")
    )
    assert (
        to_tuples(write_log_df)
        == to_tuples(totals_df.select("row_count", "missing_closes", "zero_closes"))
        == [(3, 0, 1)]
    )
