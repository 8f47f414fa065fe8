"""Test jobs on small inputs with hand-computed results. All symbols, requests and file contents are synthetic."""

import datetime as dt
import math

from pricepanel.operators.charts import compute_prefix_sums, compute_strategy_signals
from pricepanel.plans import exploration, governance, ingestion, monitoring, trading
from pricepanel.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.market import LAST_DAY, NOON, day, series, walk, weekdays

# The closes used as history before every backtest are 98, 100 and 102, with a standard deviation of 2.
HISTORY = series("A", [1.0, 1.0, 1.0, 98.0, 100.0, 102.0], day(-100))


def backtest(offset, actuals, forecasts):
    return [
        (day(offset - i), "A", "XGB", day(offset), *pair)
        for i, pair in enumerate(zip(actuals, forecasts))
    ]


def make_model_version(stock, version, stage, params=None, metrics=None):
    return (
        f"{stock}{version}",
        "validation",
        stock,
        version,
        stage,
        NOON,
        version,
        params,
        metrics,
    )


def test_sanity_gate_thresholds_are_exclusive(spark, make_market):
    points = [
        *backtest(-40, [100.0] * 2, [97.0, 97.02]),
        *backtest(-30, [100.0] * 2, [96.0, 98.0]),
        *backtest(-20, [100.0] * 2, [100.0] * 2),
        *backtest(-10, [97.0, 100.0, 103.0], [97.0, 100.0, 103.0]),
        *backtest(0, [100.0, None], [100.0, 101.0]),
    ]
    result_df = governance.sanity_gate(
        spark, make_market(raw_prices=HISTORY, backtest_points=points)
    )
    assert_rows_equal(
        result_df.drop("stock", "model_type"),
        [
            (day(-40), 0.0299, 0.01 * math.sqrt(2), 2.0, True),
            (day(-30), 0.03, math.sqrt(2), 2.0, False),
            (day(-20), 0.0, 0.0, 2.0, False),
            (day(-10), 0.0, 3.0, 2.0, False),
            (day(0), 0.0, None, 2.0, False),
        ],
    )


def test_deployment_replay_promotes_challenger_on_tie(spark, make_market):
    forecasts = {
        -40: [90.0, 91.0],
        -30: [99.0, 101.0],
        -20: [98.0, 99.0],
        -10: [101.0, 99.0],
        0: [100.0, 100.0],
    }
    points = [
        point
        for offset, values in forecasts.items()
        for point in backtest(offset, [100.0] * 2, values)
    ]
    deployments_df = governance.replay_deployments(
        spark, make_market(raw_prices=HISTORY, backtest_points=points)
    )
    assert_rows_equal(
        deployments_df.drop("stock", "model_type"),
        [
            (day(-40), 0.095, "discarded", None, None),
            (day(-30), 0.01, "promoted", day(-30), 0.01),
            (day(-20), 0.015, "outranked", day(-30), 0.01),
            (day(-10), 0.01, "promoted", day(-10), 0.01),
            (day(0), 0.0, "discarded", day(-10), 0.01),
        ],
    )


def test_production_lookup_returns_latest_values_of_known_params(spark, make_market):
    params = [
        ("max_depth", "3"),
        ("unknown", "1"),
        ("n_estimators", " 100"),
        ("max_depth", "5"),
    ]
    versions = [
        make_model_version("A", 1, "Production"),
        make_model_version("A", 2, "Production", params),
        make_model_version("A", 3, "Staging"),
    ]
    versions.append(make_model_version("B", 1, "Staging"))
    result_df = governance.production_model_lookup(
        spark, make_market(model_versions=versions)
    )
    assert_rows_equal(
        result_df.drop("registry"),
        [("A", True, 2, "A2", 2, "5", None, " 100"), ("B", False, *[None] * 6)],
    )


def test_challenger_is_promoted_on_tie_and_rejected_on_nan_metric(spark, make_market):
    mapes_by_stock = {
        "TIE": (0.02, 0.02),
        "WORSE": (0.01, 0.02),
        "UNKNOWN": (math.nan, 0.0),
    }
    versions = [make_model_version("ALONE", 1, "Staging")] + [
        make_model_version(
            stock, version, stage, metrics=[("MAPE", 9.0), ("MAPE", mapes[version])]
        )
        for stock, mapes in mapes_by_stock.items()
        for version, stage in enumerate(("Production", "Staging"))
    ]
    decisions_df = governance.champion_challenger(
        spark, make_market(model_versions=versions)
    )
    assert_rows_equal(
        decisions_df.select("stock", "challenger_stage", "champion_stage"),
        [
            ("ALONE", "Production", None),
            ("TIE", "Production", "Archived"),
            ("WORSE", "None", "Production"),
            ("UNKNOWN", "None", "Production"),
        ],
    )


def test_chart_requests_follow_validation_order_and_use_requested_windows(
    spark, make_market
):
    requests = [
        (1, NOON, "a", None, day(-2), " 1", "02"),
        (2, NOON, "a", "et", None, None, None),
        (3, NOON, None, "XGB", None, "x", None),
        (4, NOON, "b", None, None, "0", "2"),
        (5, NOON, "b", None, None, "16", None),
        (6, NOON, " a", None, None, None, None),
    ]
    data_dir = make_market(
        raw_prices=series("A.SA", [5.0, 6.0, 4.0, 4.0, 7.0]),
        chart_requests=requests * 2,
    )
    assert_rows_equal(
        trading.validate_chart_requests(spark, data_dir),
        [
            (1, "A.SA", 1, 2, day(-2), "ok"),
            (2, "A.SA", 3, 15, day(-14), "ok"),
            (3, None, None, 15, day(-14), "bad_model_type"),
            (4, "B.SA", None, 2, day(-14), "bad_window"),
            (5, "B.SA", 16, 15, day(-14), "window_order"),
            (6, " A.SA", 3, 15, day(-14), "unknown_stock"),
        ],
    )
    signals_df = trading.signals_for_requests(spark, data_dir)
    assert_rows_equal(
        signals_df,
        [(1, day(-2), "A.SA", "SELL", 4.0), (1, LAST_DAY, "A.SA", "BUY", 7.0)],
    )


def test_extreme_closes_do_not_corrupt_later_request_signals(spark, make_market):
    closes = [*walk(30, 1), 1e20, *walk(150, 2), 1e200, *walk(150, 3)]
    request = (1, NOON, "a", None, day(-999), None, None)
    data_dir = make_market(raw_prices=series("A.SA", closes), chart_requests=[request])
    daily = (
        trading.crossover_signals(spark, data_dir)
        .filter("coalesce(buy_price, sell_price) IS NOT NULL")
        .collect()
    )
    assert len(daily) > 20
    assert_rows_equal(
        trading.signals_for_requests(spark, data_dir).select(
            "trade_date", "action", "price"
        ),
        [
            (row.trade_date, "BUY" if row.buy_price else "SELL", row.price)
            for row in daily
        ],
    )


def test_prefix_sums_use_decimals_only_when_doubles_lose_precision(spark):
    deltas = [3.0, 1.0, 1.0, 2.0, 2.0, 1.0, 2.0]
    base_prices = {"ORDINARY": 1e6, "LARGEST_EXACT": 2.0**47, "LARGE": 2.0**52}
    rows = [
        row
        for stock, base in base_prices.items()
        for row in series(stock, [base + delta for delta in deltas])
    ]
    prices_df = spark.createDataFrame(
        rows, "trade_date date, stock string, cents double"
    )
    assert_rows_equal(
        compute_prefix_sums(prices_df).filter("decimal IS NOT NULL").select("stock"),
        [("LARGE",)],
    )

    strategies_df = prices_df.selectExpr(
        "stock", "1 AS short_rows", "2 AS long_rows"
    ).distinct()
    crossovers = [
        (weekdays(7)[i], action)
        for i, action in ((1, "SELL"), (3, "BUY"), (5, "SELL"), (6, "BUY"))
    ]
    signals_df = compute_strategy_signals(strategies_df, prices_df).select(
        "stock", "trade_date", "action"
    )
    assert_rows_equal(
        signals_df,
        [(stock, *crossover) for stock in base_prices for crossover in crossovers],
    )


def test_trades_pair_buy_with_next_sell_and_sweep_ranks_windows_by_profit(
    spark, make_market
):
    data_dir = make_market(raw_prices=series("A", [5.0, 4.0, 6.0, 9.0, 8.0, 8.5, 9.25]))
    dates = weekdays(7)
    assert_rows_equal(
        trading.round_trip_trades(spark, data_dir, short=1, long=2),
        [
            ("A", dates[2], 6.0, dates[4], 8.0, False, 2.0, 4),
            ("A", dates[5], 8.5, dates[6], 9.25, True, 0.75, 1),
        ],
    )
    assert_rows_equal(
        trading.crossover_window_sweep(spark, data_dir, shorts=[1], longs=[2, 3, 8, 9]),
        [
            ("A", 1, 3, 1, 3.25, 1),
            ("A", 1, 2, 2, 2.75, 2),
            ("A", 1, 8, 0, 0.0, 3),
            ("A", 1, 9, 0, 0.0, 4),
        ],
    )


def test_box_plot_stats_and_histogram_bins(spark, make_market):
    data_dir = make_market(raw_prices=series("A", [1.0, 2.0, 3.0, 4.0, 9.0]))
    box_stats_df = exploration.box_stats_by_calendar(spark, data_dir).filter(
        "bucket IN ('all', 'Monday')"
    )
    overall_stats = ("all", "all", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert_rows_equal(
        box_stats_df.drop("stock"),
        [overall_stats, ("day_name", "Monday", 1, *[3.0] * 5, 0)],
    )
    histogram_df = exploration.price_histogram(
        spark, data_dir, bins=4, recent_after=day(-1)
    ).drop("stock")
    expected_bins = [
        ("all", i, 1.0 + 2 * i, 3.0 + 2 * i, count)
        for i, count in enumerate((2, 2, 0, 1))
    ]
    assert_rows_equal(histogram_df, [*expected_bins, ("recent", 0, 9.0, 9.0, 1)])


def test_normality_k2_matches_published_z_score_formulas(spark, make_market):
    # A quarter of the closes are 1 higher than the rest, giving a skewness of 2 / sqrt(3) and a kurtosis of 7 / 3.
    n = 20
    skewness = 2 / math.sqrt(3)
    kurtosis = 7 / 3
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta - 1)) - 1
    scaled_skew = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)) * (w2 - 1) / 2)
    skew_score = math.asinh(scaled_skew) / math.sqrt(math.log(w2) / 2)
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    b = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / b * (2 / b + math.sqrt(1 + 4 / b**2))
    kurtosis_score = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(4.5 * a)
    k2 = skew_score**2 + kurtosis_score**2
    result_df = exploration.normality_k2(
        spark, make_market(raw_prices=series("A", [7.0, 7.0, 7.0, 8.0] * 5)), day(-7)
    )
    assert_rows_equal(
        result_df, [("A", "all", n, skewness, kurtosis - 3, k2, math.exp(-k2 / 2))]
    )


def test_model_leaderboard_and_rolling_accuracy_alerts(spark, make_market):
    dates = weekdays(8)
    errors = [0, 0, 0, 0, 10, 5, 0, 0]
    forecasts = [
        (date, "A", 100.0 + error, "xgb", day(-20))
        for date, error in zip(dates, errors)
    ]
    forecasts += [(date, "A", 95.0, "ET", day(-20)) for date in dates[2:6]]
    log = [(i, *row) for i, row in enumerate(forecasts)]
    data_dir = make_market(raw_prices=series("A", [100.0] * 8), forecast_log=log)
    assert_rows_equal(
        monitoring.model_leaderboard(spark, data_dir),
        [("A", 4, 0.0375, 0.05, 2, 1, "XGB")],
    )
    assert_rows_equal(
        monitoring.rolling_accuracy_alerts(spark, data_dir).drop("stock", "model_type"),
        zip(
            dates[4:],
            (0.02, 0.03, 0.03, 0.03),
            (False, True, True, True),
            (False, True, False, False),
        ),
    )


def test_dashboard_summary_uses_latest_run_and_backtest_per_stock(spark, make_market):
    log = [(1, day(1), "A", 8.0, "XGB", day(0)), (2, day(2), "A", 10.0, "xgb", day(0))]
    log.append((3, day(1), "A", 1.0, "XGB", day(-1)))
    points = backtest(-7, [1.0], [5.0]) + backtest(0, [10.0, 10.0], [13.0, 6.0])
    assert_rows_equal(
        trading.dashboard_summary(
            spark, make_market(forecast_log=log, backtest_points=points)
        ),
        [("A", LAST_DAY, 2, 8.0, 10.0, 2.0, 25.0, LAST_DAY, 2, 0.35, 3.5, 3.54, 0.35)],
    )


def test_legacy_and_current_forecast_files_load_into_same_schema(spark, make_market):
    legacy = "Stock,Date,Forecast,model_type\r\na.SA,2021-03-17, 1e1 ,xgb\r\na.SA,2021-02-30,1,xgb"
    current = "DATE,STOCK,CLOSE_LAG_1,FORECAST,MODEL_TYPE,RUN_DATE\n\n2021-03-17,B,2.5,nan,ET,2021-03-16\n2021-03-17,B"
    files = [
        (1, "output", "old.csv", legacy),
        (2, "output", "new.csv", current),
        (3, "raw", "other.csv", legacy),
    ]
    assert_rows_equal(
        ingestion.load_forecast_files(spark, make_market(csv_files=files)),
        [
            (1, 2, LAST_DAY, "a.SA", None, None, None, 10.0, "XGB", None),
            (2, 3, LAST_DAY, "B", 2.5, None, None, None, "ET", day(-1)),
        ],
    )


def test_stock_with_history_is_scored_or_reported_as_unscored(
    spark, make_market, out_dir
):
    prices = series("A", [10.0] * 4) + series("NEVER", [10.0] * 4)
    data_dir = make_market(
        raw_prices=prices, forecast_log=[(1, LAST_DAY, "A", 11.0, "XGB", day(-1))]
    )
    scores_df = monitoring.daily_forecast_evaluation(
        spark, data_dir, out_dir, model_type="xgb"
    )
    assert_rows_equal(scores_df.select("stock", "mae", "mape"), [("A", 1.0, 0.1)])
    unscored_df = Warehouse(spark, out_dir).table("unscored_forecasts").read()
    assert_rows_equal(unscored_df, [("NEVER", "XGB", day(-1), LAST_DAY, "not_in_run")])


def test_recommendations_are_scored_against_subsequent_closes(spark, make_market):
    """With 1- and 2-day windows, every price reversal triggers a signal. All runs are dated the previous Wednesday."""
    falling = [9.0, 8.0]
    prices = [
        *series("RIGHT", [*falling, 7.0, 8.0, 9.0, 9.5, 1.0]),
        *series("WRONG", [8.0, 9.0, 10.0, 11.0, 12.0, 13.25, 14.0]),
        *series("HELD", [*falling, 7.0, 6.0, 7.0, 8.0, 9.0]),
        *series("OPEN", [*falling, 9.0], day(-6)),
        *series("SUSPENDED", falling, day(-7)),
        (LAST_DAY, "SUSPENDED", 5.0),
    ]
    forecasts = dict.fromkeys(["RIGHT", "OPEN", "SUSPENDED"], (8.5, 9.0)) | {
        "WRONG": (9.5, 9.0),
        "HELD": (7.0, 6.0),
    }
    rows = [
        (date, stock, price)
        for stock, values in forecasts.items()
        for date, price in zip((day(-6), day(-1)), values)
    ]
    rows.append((day(-4), "WRONG", 9.25))
    log = [(i, *row, "xgb", day(-7)) for i, row in enumerate(rows)]
    data_dir = make_market(raw_prices=prices, forecast_log=log)
    assert_rows_equal(
        trading.forecast_recommendations(spark, data_dir, 1, 2).filter(
            "stock IN ('WRONG', 'HELD')"
        ),
        [
            ("WRONG", "XGB", day(-7), "SELL", day(-4), 9.25),
            ("HELD", "XGB", day(-7), "HOLD", None, None),
        ],
    )
    assert_rows_equal(
        trading.score_recommendations(spark, data_dir, 1, 2).drop(
            "model_type", "run_date"
        ),
        [
            ("RIGHT", "BUY", day(-6), 4, True, "BUY", day(-5), True, 2.5),
            ("WRONG", "SELL", day(-4), 4, True, "HOLD", None, False, -1.25),
            ("HELD", "HOLD", None, 4, True, "BUY", day(-2), False, None),
            ("OPEN", "BUY", day(-6), 1, False, None, None, None, None),
            ("SUSPENDED", "BUY", day(-6), 0, False, None, None, None, None),
        ],
    )


def test_profit_is_rounded_only_for_closed_positions(spark, make_market):
    closes = {"OPEN": [10.0, 11.0, 10.5, 12.0, 12.25], "CLOSED": [8.0, 9.0, 12.0, 11.5]}
    closes |= {"SOLD": [0.0, -1.5], "FLAT": [5.0] * 2}
    data_dir = make_market(
        raw_prices=[
            row for stock, values in closes.items() for row in series(stock, values)
        ]
    )
    assert_rows_equal(
        trading.crossover_trading_profit(spark, data_dir, short=1, long=2),
        [
            ("OPEN", 2, 1, True, -0.25, -2.5, -25.0),
            ("CLOSED", 1, 1, False, 2.0, 25.0, 25.0),
            ("SOLD", 0, 1, False, -2.0, None, None),
            ("FLAT", 0, 0, False, 0.0, 0.0, 0.0),
        ],
    )


def test_intraday_bars_use_exchange_time_and_signals_use_utc(spark, make_market):
    def timestamp(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    ticks = [
        (1, timestamp(0), 5.0),
        (3, timestamp(4.5), 7.0),
        (2, timestamp(4.5), 6.0),
        (4, timestamp(4.9), math.nan),
        (5, timestamp(5), 0.0),
    ]
    data_dir = make_market(
        price_ticks=[
            (tick_id, "A", time, -180, price, time)
            for tick_id, time, price in ticks * 2
        ]
    )
    assert_rows_equal(
        ingestion.intraday_bars(spark, data_dir),
        [
            ("A", 5, timestamp(-180), 7.0, 3),
            ("A", 5, timestamp(-175), 0.0, 1),
            ("A", 60, timestamp(-180), 0.0, 4),
        ],
    )
    assert_rows_equal(
        trading.intraday_crossover_signals(spark, data_dir, short=1, long=2),
        [("A", timestamp(4), "BUY", 7.0), ("A", timestamp(5), "SELL", 0.0)],
    )


def test_period_bars_head_tail_coverage_and_gaps_with_missing_closes(
    spark, make_market
):
    """Stock A has closes on Thursday, Tuesday and Wednesday. B's close marks the Friday in between as a trading day."""
    data_dir = make_market(
        raw_prices=[
            *series("A", [1.0, None, math.nan, 4.0, 5.004]),
            (day(-5), "B", 9.0),
        ]
    )

    def run_for_stock_a(job, **options):
        return job(spark, data_dir, **options).filter("stock = 'A'").drop("stock")

    assert_rows_equal(
        run_for_stock_a(ingestion.calendar_period_bars),
        [
            ("1wk", day(-9), day(-6), 1.0, 1),
            ("1wk", day(-2), LAST_DAY, 5.004, 2),
            ("1mo", dt.date(2021, 3, 1), LAST_DAY, 5.004, 3),
            ("3mo", dt.date(2021, 1, 1), LAST_DAY, 5.004, 3),
        ],
    )
    assert_rows_equal(
        run_for_stock_a(exploration.series_head_tail, rows=2),
        [
            ("head", 1, day(-6), 1.0),
            ("head", 2, day(-5), None),
            ("tail", 4, day(-1), 4.0),
            ("tail", 5, day(0), 5.004),
        ],
    )
    assert_rows_equal(
        run_for_stock_a(exploration.weekday_coverage).filter("day_of_week IN (0, 3)"),
        [(0, "Monday", 1, 0, 0.0), (3, "Thursday", 1, 1, 1.0)],
    )
    assert_rows_equal(
        run_for_stock_a(exploration.observation_gaps), [(day(-6), day(-1), 5, 2, 1)]
    )


def test_range_summary_error_by_lead_and_missing_forecasts_across_two_runs(
    spark, make_market
):
    friday, tuesday = day(-5), day(-1)
    log = [
        (day(-2), "A", 8.0, "xgb", friday),
        (day(-2), "A", 99.0, "XGB", friday),
        (LAST_DAY, "A", 11.0, "XGB", friday),
        (LAST_DAY, "A", 24.0, "XGB", tuesday),
        (LAST_DAY, "A", math.nan, "ET", tuesday),
        (day(1), "B", 0.0, "ET", tuesday),
    ]
    data_dir = make_market(
        raw_prices=series("A", [10.0, 10.0, 10.0, 20.0]),
        forecast_log=[(i, *row) for i, row in enumerate(log)],
    )
    assert_rows_equal(
        monitoring.forecast_range_summary(spark, data_dir),
        [
            ("A", "XGB", friday, 2, 8.0, 11.0, 3.0, 37.5),
            ("A", "XGB", tuesday, 1, 24.0, 24.0, 0.0, 0.0),
            ("B", "ET", tuesday, 1, 0.0, 0.0, 0.0, None),
        ],
    )
    assert_rows_equal(
        monitoring.forecast_error_by_lead(spark, data_dir),
        [
            ("XGB", 1, 2, 1, 3.0, math.sqrt(10), 0.2, 0.2),
            ("XGB", 3, 1, 1, 9.0, 9.0, 0.45, 0.45),
        ],
    )
    assert_rows_equal(
        monitoring.missing_forecasts(spark, data_dir).select(
            "stock", "model_type", "reason"
        ),
        [
            ("A", "ET", "no_value"),
            ("B", "ET", "date_not_covered"),
            ("B", "XGB", "not_in_run"),
        ],
    )
