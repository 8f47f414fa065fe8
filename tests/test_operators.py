"""Tests for operators on small handwritten and random series, using non-default settings."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricepanel.models.scoring import forecast_recursively
from pricepanel.operators import dynamics, forecasting, trading
from pricepanel.operators.features import FeatureSet, add_features, feature_rows
from pricepanel.operators.series import convert_closes_to_cents
from pricepanel.sources.schemas import INPUT_SCHEMAS
from tests.comparing import assert_rows_equal, to_tuples
from tests.market import day, series, walk

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def prices(spark):
    return lambda rows: spark.createDataFrame(rows, INPUT_SCHEMAS["raw_prices"])


def column(df, name):
    return [row[name] for row in df.orderBy("trade_date").collect()]


def test_moving_average_excludes_current_row_and_requires_full_window(prices):
    prices_df = prices(
        series("A", [1.0, 2.0, 3.0, 4.0, 5.0, None, 7.0, 8.0, 9.0, 10.0])
    )
    assert column(add_features(prices_df), "close_ma_3") == [
        None,
        None,
        None,
        2,
        3,
        4,
        None,
        None,
        None,
        8,
    ]


def test_single_row_stocks_produce_no_feature_rows(prices):
    assert feature_rows(
        prices([(day(offset), f"S{offset}", 1.0) for offset in range(4)])
    ).isEmpty()


def test_feature_set_determines_columns_and_lookback(prices):
    feature_set = FeatureSet(["Close_MA_2", "MONTH", "close_lag_4", "month"])
    features_df = feature_rows(
        prices(series("A", [1.0, 2.0, 3.0, 4.0, 5.0])), feature_set
    )
    assert (
        features_df.columns[3:] == ["close_ma_2", "month", "close_lag_4"]
        and feature_set.lookback == 4
    )
    assert to_tuples(features_df) == [(day(0), "A", 5.0, 3.5, 3, 1.0)]


@pytest.mark.parametrize(
    ("last_day", "count"), [(-2, 6), (1, 6), (2, 5), (3, 5), (4, 6)]
)
def test_seven_day_horizon_has_five_rows_after_friday_or_saturday_otherwise_six(
    prices, last_day, count
):
    history_df = prices([(day(last_day - days_ago), "A", 1.0) for days_ago in range(3)])
    assert (
        forecasting.build_future_frame(
            forecasting.build_forecast_origins(history_df, 7)
        ).count()
        == count
    )


def test_doubled_ma_mode_counts_latest_forecast_twice(prices):
    origins_df = forecasting.build_forecast_origins(
        prices(series("A", [10.0, 20.0, 60.0])), 7
    )
    forecasts_df = forecasting.forecast_with_predictors(
        origins_df, {"FIXED": lambda x: F.lit(90.0)}
    )
    assert column(forecasts_df.filter("ma_mode = 'plain'"), "close_ma_3")[
        :4
    ] == pytest.approx([30, 170 / 3, 80, 90])
    assert column(forecasts_df.filter("ma_mode = 'doubled'"), "close_ma_3")[
        :4
    ] == pytest.approx([30, 80, 90, 90])


@pytest.mark.parametrize("ma_mode", forecasting.MA_MODES)
def test_saved_model_forecasts_match_equivalent_column_expression(
    spark, prices, ma_mode
):
    feature_set = FeatureSet(["close_ma_5", "day_of_week", "close_lag_3", "close_ma_1"])
    origins_df = forecasting.build_forecast_origins(
        prices(series("A", walk(8, 3))), 30, feature_set
    )
    nodes = [
        (0, 0, "close_ma_5", 20.0, 1.0, None),
        (0, 1, "day_of_week", 2.0, 1.0, None),
    ]
    nodes += [
        (0, node_no, None, None, None, leaf_value)
        for node_no, leaf_value in ((2, -3.0), (3, 1.0), (4, 5.0))
    ]
    model_df = spark.createDataFrame(
        [(1, "A", "xgb", 20.0, 0.5, nodes)], INPUT_SCHEMAS["saved_models"]
    )

    def predict(x):
        return (
            F.when(x["close_ma_5"] >= 20, 18.5)
            .when(x["day_of_week"] >= 2, 22.5)
            .otherwise(20.5)
        )

    columns = ["trade_date", "step", *feature_set.names, "forecast"]
    expected_df = forecasting.forecast_with_predictors(
        origins_df, {"RULE": predict}, feature_set
    ).filter(F.col("ma_mode") == ma_mode)
    assert_rows_equal(
        forecast_recursively(
            origins_df.join(model_df, "stock"), ma_mode, feature_set
        ).select(columns),
        expected_df.select(columns),
    )


@pytest.mark.parametrize("period", [2, 5, 6])
def test_decomposition_recovers_seasonality_with_linear_trend(prices, period):
    seasonal = np.arange(period) ** 2 - np.mean(np.arange(period) ** 2)
    closes = [float(50 + 0.3 * i + seasonal[i % period]) for i in range(3 * period + 1)]
    components_df = dynamics.decompose(prices(series("A", closes)), period)
    assert column(components_df, "seasonal") == pytest.approx(
        [seasonal[i % period] for i in range(len(closes))]
    )
    null_padding = [None] * (period // 2)
    assert (
        column(components_df, "residual")
        == null_padding + [0.0] * (len(closes) - 2 * len(null_padding)) + null_padding
    )


@few_examples
@given(
    st.lists(st.lists(st.integers(8, 11), max_size=40), min_size=8, max_size=12),
    st.integers(1, 3),
    st.integers(0, 4),
)
def test_signals_match_stateful_reference_implementation(
    prices, panel, short_window, window_delta
):
    long_window = short_window + window_delta
    expected = []
    rows_by_stock = [
        series(f"S{i}", [cents / 100 for cents in stock_cents])
        for i, stock_cents in enumerate(panel)
    ]
    for stock_cents, stock_rows in zip(panel, rows_by_stock):
        previous_side = 0
        for end in range(long_window, len(stock_cents) + 1):
            side = np.sign(
                sum(stock_cents[end - short_window : end]) * long_window
                - sum(stock_cents[end - long_window : end]) * short_window
            )
            if side and side != previous_side:
                date, stock, close = stock_rows[end - 1]
                expected.append((stock, date, "BUY" if side > 0 else "SELL", close))
                previous_side = side
    cents_df = convert_closes_to_cents(
        prices([row for stock_rows in rows_by_stock for row in stock_rows])
    )
    assert_rows_equal(
        trading.filter_signals(
            trading.with_actions(cents_df, short_window, long_window),
            "stock",
            "trade_date",
        ),
        expected,
    )
    assert_rows_equal(
        trading.compute_intraday_signals(
            cents_df.withColumnRenamed("trade_date", "bar_start"),
            short_window,
            long_window,
        ),
        expected,
    )


def test_extreme_price_does_not_reduce_precision_of_later_moving_averages(prices):
    signals_df = trading.build_signal_table(
        convert_closes_to_cents(prices(series("A", [1e20, 0.01, 0.02, 0.03]))), 1, 2
    )
    assert column(signals_df, "sma_2")[2:] == [0.015, 0.025]
