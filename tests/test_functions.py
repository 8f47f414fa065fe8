"""Tests comparing column expressions with plain Python reference implementations."""

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from pricepanel.functions import dates, distributions, metrics, numbers
from tests.comparing import assert_rows_equal, to_tuples


def evaluate(spark, expression, values):
    df = spark.createDataFrame(list(enumerate(values)), "position int, x double")
    return [value for _, value in sorted(to_tuples(df.select("position", expression)))]


def test_assert_rows_equal_detects_mismatches():
    assert_rows_equal([(1, 0.1 + 0.2), (2, None)], [(2, None), (1, 0.3)])
    for mismatched_rows in (
        [(1, 0.31)],
        [(1, None)],
        [(2, 0.3)],
        [(1, 0.3), (1, 0.3)],
        [],
        [(1, math.nan)],
    ):
        with pytest.raises(AssertionError):
            assert_rows_equal([(1, 0.3)], mismatched_rows)


def test_rounding_is_half_to_even_on_the_scaled_double(spark):
    values = [2.675, 1.005, 0.125, 1.115, 117.435, -0.125]
    assert evaluate(spark, numbers.round_half_even("x", 2), values) == [
        2.68,
        1.0,
        0.12,
        1.12,
        117.44,
        -0.12,
    ]


def test_non_finite_values_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf, 0.0, -1e308]
    assert evaluate(spark, numbers.finite_or_null("x"), values) == [
        None,
        None,
        None,
        None,
        0.0,
        -1e308,
    ]


def test_normal_cdf_is_accurate_in_centre_and_tails(spark):
    points = [step / 16 for step in range(-160, 161)] + [-1e200, -45.0, 45.0, 1e200]
    for z, actual in zip(
        points, evaluate(spark, distributions.normal_cdf("x"), points)
    ):
        assert actual == pytest.approx(
            math.erfc(-z / math.sqrt(2)) / 2, rel=1e-11, abs=1e-300
        )
    assert evaluate(spark, distributions.normal_cdf("x"), [None]) == [None]


def test_normal_quantile_inverts_the_cdf(spark):
    probabilities = [
        1e-11,
        1e-7,
        1e-3,
        *(step / 200 for step in range(1, 200)),
        1 - 1e-7,
    ]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(
        spark, distributions.normal_quantile("x"), probabilities
    ) == pytest.approx(expected, rel=1e-13)


def test_kolmogorov_tail_matches_series_expansion(spark):
    points = [0.05, 0.3, 0.6, 0.999, 1.0, 1.36, 2.0, 3.5]
    expected = [
        2
        * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 500)
        )
        for x in points
    ]
    assert evaluate(spark, distributions.kolmogorov_tail("x"), points) == pytest.approx(
        expected, rel=1e-12
    )


def test_day_counts_match_brute_force(spark):
    spans = [
        (dt.date(1969, 12, 20) + dt.timedelta(start_offset), length)
        for start_offset in range(16)
        for length in range(17)
    ]
    ranges_df = spark.createDataFrame(
        [
            (start_date, start_date + dt.timedelta(length))
            for start_date, length in spans
        ],
        "first date, last date",
    )
    counts_df = ranges_df.select(
        "first",
        "last",
        dates.count_business_days("first", "last"),
        dates.count_weekday(F.lit(2), "first", "last"),
    )
    expected = []
    for start_date, length in spans:
        days = [start_date + dt.timedelta(offset) for offset in range(length + 1)]
        expected.append(
            (
                start_date,
                days[-1],
                sum(d.weekday() < 5 for d in days[1:]),
                sum(d.weekday() == 2 for d in days),
            )
        )
    assert_rows_equal(counts_df, expected)


def test_weekend_adjusted_horizon():
    assert [dates.weekend_adjusted_horizon(days) for days in (3, 7, 14, 30)] == [
        3,
        5,
        10,
        22,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = F.lit("2021-03-14 02:37:12.000005").cast("timestamp_ntz")
    result_df = spark.range(1).select(
        dates.bar_start(timestamp, 15), dates.to_exchange_time(timestamp, F.lit(-180))
    )
    assert to_tuples(result_df) == [
        (dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 13, 23, 37, 12, 5))
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10.0, 11.0), (20.0, 17.0)], (0.125, 2.0, 2.24, 0.13)),
        ([(0.0, 1.0)], (2.0**52, 1.0, 1.0, None)),
        ([(-2.0, -1.0), (2.0, 2.0)], (0.25, 0.5, 0.71, None)),
    ],
)
def test_reported_metrics(spark, pairs, expected):
    pairs_df = spark.createDataFrame(pairs, "actual double, forecast double")
    assert_rows_equal(
        pairs_df.agg(*metrics.rounded_metrics("mape", "mae", "rmse", "wape")),
        [expected],
    )
