"""Recursive forecasting: each forecast is appended to the history used to compute the next day's features.

There are two moving-average modes. ``plain`` is the mean of the last n values.
``doubled`` is, from the second step on, the mean of the last n - 1 values with the latest counted twice.
Daily inference uses ``doubled`` for consistency with previously published forecasts; backtests use ``plain``.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.dates import business_days_after
from pricepanel.functions.numbers import ZERO_TOLERANCE
from pricepanel.operators.features import DEFAULT_FEATURES, FeatureSet
from pricepanel.operators.series import date_window, by_stock, last_rows

MA_MODES = ("plain", "doubled")

# Builds a forecast expression from feature columns keyed by name.
Formula = Callable[[Mapping[str, Column]], Column]

# Untrained baselines that a model should outperform.
BASELINES: dict[str, Formula] = {
    "NAIVE": lambda x: x["close_lag_1"],
    "MA3": lambda x: x["close_ma_3"],
    "LINEAR": lambda x: 0.5 * x["close_lag_1"]
    + 0.3 * x["close_lag_2"]
    + 0.2 * x["close_ma_3"],
}


def validate_ma_mode(ma_mode: str) -> str:
    if ma_mode not in MA_MODES:
        raise ValueError(
            f"Unknown moving-average mode {ma_mode!r}: choose from {', '.join(MA_MODES)}"
        )
    return ma_mode


def collect_recent_closes(history: DataFrame, count: int) -> DataFrame:
    """Return ``last_date`` and the last ``count`` closes, oldest first, for each stock with at least ``count`` rows."""
    count = max(count, 1)
    recent_df = (
        last_rows(history.select("stock", "trade_date", "close_price"), count)
        .groupBy("stock")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.sort_array(F.collect_list(F.struct("trade_date", "close_price")))[
                "close_price"
            ].alias("closes"),
        )
    )
    return recent_df.filter(F.size("closes") == count)


def build_forecast_origins(
    history: DataFrame, horizon: int, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Collect recent closes and add the ``dates`` to forecast: the business days in the next ``horizon`` + 1 days."""
    if horizon < 0:
        raise ValueError(f"The horizon must not be negative, got {horizon}")
    return collect_recent_closes(history, features.lookback).withColumn(
        "dates", business_days_after("last_date", horizon + 1)
    )


def next_day_feature_columns(
    closes: Column, features: FeatureSet, is_doubled: Column | None = None
) -> dict[str, Column]:
    """Build the next day's lag and moving-average columns from an array of closes."""

    def mean(lags):
        return reduce(operator.add, (F.element_at(closes, -lag) for lag in lags)) / len(
            lags
        )

    columns = {
        name: F.element_at(closes, -size) for name, size in features.lags.items()
    }
    for name, size in features.averages.items():
        lags = range(size, 0, -1)
        columns[name] = (
            mean(lags)
            if is_doubled is None
            else F.when(is_doubled, mean([*lags[1:], 1])).otherwise(mean(lags))
        )
    return columns


def build_future_frame(
    origins: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Build one row per forecast date. Lags and averages are null after step 1 because they depend on predictions."""
    exploded_df = origins.select(
        "stock", "closes", F.posexplode("dates").alias("index", "trade_date")
    )
    first_step_cols = {
        name: F.when(F.col("index") == 0, value)
        for name, value in next_day_feature_columns(F.col("closes"), features).items()
    }
    features_df = exploded_df.withColumns(
        {"step": F.col("index") + 1} | features.calendar_columns() | first_step_cols
    )
    return features_df.select("trade_date", "stock", "step", *features.names)


def forecast_with_predictors(
    origins: DataFrame,
    predictors: Mapping[str, Formula] = BASELINES,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Return forecasts and their input features for every origin, predictor and moving-average mode.

    The recursion is a fold over each row's dates, so it needs no shuffle and no job per step.
    """

    def build_features(closes, date):
        is_doubled = (F.col("ma_mode") == "doubled") & (
            F.size(closes) > F.size("closes")
        )
        return features.calendar_columns(date) | next_day_feature_columns(
            closes, features, is_doubled
        )

    def append_forecast(closes, date):
        x = build_features(closes, date)
        forecast = F.coalesce(
            *(
                F.when(F.col("predictor") == name, predict(x))
                for name, predict in predictors.items()
            )
        )
        return F.array_append(closes, forecast.cast("double"))

    steps_df = (
        origins.withColumn("predictor", F.explode(F.lit(list(predictors))))
        .withColumn("ma_mode", F.explode(F.lit(list(MA_MODES))))
        .withColumn(
            "path",
            F.aggregate(
                "dates", F.col("closes").cast("array<double>"), append_forecast
            ),
        )
        .select("*", F.posexplode("dates").alias("index", "trade_date"))
        .withColumn("known", F.slice("path", 1, F.size("closes") + F.col("index")))
    )
    feature_cols = build_features(F.col("known"), F.col("trade_date"))
    return steps_df.select(
        "stock",
        "predictor",
        "ma_mode",
        "trade_date",
        (F.col("index") + 1).alias("step"),
        *(feature_cols[name].alias(name) for name in features.names),
        F.get("path", F.size("known")).alias("forecast"),
    )


def _error_totals(step: int, forecast_col: str) -> Column:
    """Aggregate the sums needed for a forecast column's error metrics. Errors below ``ZERO_TOLERANCE`` count as 0."""
    abs_error = f"abs(actual_{step} - {forecast_col})"
    error = f"if({abs_error} < {ZERO_TOLERANCE}, 0, {abs_error})"
    return F.expr(f"""struct(
        {step} AS step, sum({error}) AS absolute, sum({error} * {error}) AS squared, sum(actual_{step}) AS actuals
    )""")


def compute_walk_forward_errors(
    prices: DataFrame, steps: int, predictors: Mapping[str, Formula] = BASELINES
) -> DataFrame:
    """Compute walk-forward errors of ``plain`` recursive forecasts per stock, predictor and step.

    ``prices`` must have one ``price`` per stock and day. Every day with two preceding and ``steps`` following
    rows is an origin, and predictors receive two lags and the three-day mean. Forecasts stay in wide format,
    one row per origin, and only the aggregated totals are exploded into rows.
    """
    window = date_window()
    offset_cols = {f"back_{lag}": F.lag("price", lag).over(window) for lag in (1, 2)}
    offset_cols |= {
        f"actual_{step}": F.lead("price", step).over(window)
        for step in range(1, steps + 1)
    }
    origins = (
        by_stock(prices)
        .withColumns(offset_cols)
        .dropna(subset=["back_2", f"actual_{steps}"])
    )

    paths = {name: ["back_2", "back_1", "price"] for name in predictors}
    error_aggs = []
    for step in range(1, steps + 1):
        forecasts = {}
        for i, (name, path) in enumerate(paths.items()):
            mean = F.expr("({} + {} + {}) / 3".format(*path[-3:]))
            x = {
                "close_lag_1": F.col(path[-1]),
                "close_lag_2": F.col(path[-2]),
                "close_ma_3": mean,
            }
            path.append(f"forecast_{i}_{step}")
            forecasts[path[-1]] = predictors[name](x)
            error_aggs.append(
                _error_totals(step, path[-1]).withField("predictor", F.lit(name))
            )
        origins = origins.withColumns(forecasts)

    totals_df = origins.groupBy("stock").agg(
        F.count("*").alias("origins"), F.array(*error_aggs).alias("totals")
    )
    return totals_df.select("stock", "origins", F.inline_outer("totals")).select(
        "stock",
        "predictor",
        "step",
        "origins",
        (F.col("absolute") / F.col("origins")).alias("mae"),
        F.sqrt(F.col("squared") / F.col("origins")).alias("rmse"),
        F.try_divide("absolute", "actuals").alias("wape"),
    )
