"""Calendar, lag and moving-average features."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricepanel.defaults import FEATURE_NAMES
from pricepanel.functions.dates import CALENDAR_PARTS
from pricepanel.functions.numbers import round_half_even
from pricepanel.operators.bars import deduplicate_ticks
from pricepanel.operators.series import date_window, by_stock, daily_closes
from pricepanel.operators.skew import sliced_window, with_even_slices


class FeatureSet:
    """A validated list of case-insensitive feature names: calendar parts, ``close_lag_<n>`` and ``close_ma_<n>``."""

    def __init__(self, names: Iterable[str] = FEATURE_NAMES):
        self.names = tuple(dict.fromkeys(name.lower() for name in names))
        self.calendar = tuple(name for name in self.names if name in CALENDAR_PARTS)
        self.lags: dict[str, int] = {}
        self.averages: dict[str, int] = {}
        for name in self.names:
            if match := re.fullmatch(r"close_(lag|ma)_(0*[1-9][0-9]*)", name):
                (self.lags if match[1] == "lag" else self.averages)[name] = int(
                    match[2]
                )
            elif name not in self.calendar:
                raise ValueError(
                    f"Unknown feature {name!r}: use {', '.join(CALENDAR_PARTS)}, "
                    "or close_lag_<n> and close_ma_<n> with a positive size"
                )
        if not self.names:
            raise ValueError("At least one feature is needed")

    @property
    def lookback(self) -> int:
        """Number of preceding closes required to compute the features."""
        return max((*self.lags.values(), *self.averages.values()), default=0)

    def calendar_columns(self, date: Column | str = "trade_date") -> dict[str, Column]:
        return {name: CALENDAR_PARTS[name](date) for name in self.calendar}

    def window_columns(self, window: WindowSpec) -> dict[str, Column]:
        """Build lag and moving-average columns from the ``close_price`` of the preceding rows."""
        lags = {
            name: F.lag("close_price", size).over(window)
            for name, size in self.lags.items()
        }
        return lags | {
            name: preceding_mean("close_price", size, window)
            for name, size in self.averages.items()
        }


DEFAULT_FEATURES = FeatureSet()


def preceding_mean(col_name: str, size: int, window: WindowSpec) -> Column:
    """Return the mean of the ``size`` values before the current row, or null if any are missing."""
    frame = window.rowsBetween(-size, -1)
    return F.when(
        F.count(col_name).over(frame) == size, F.sum(col_name).over(frame) / size
    )


def _with_features(closes: DataFrame, features: FeatureSet) -> DataFrame:
    rounded_df = closes.withColumn("close_price", round_half_even("close_price", 2))
    return rounded_df.withColumns(features.window_columns(date_window())).withColumns(
        features.calendar_columns()
    )


def add_features(
    closes: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Round daily closes to cents and add the features, null where earlier closes are missing."""
    return _with_features(by_stock(closes), features)


def build_complete_features(
    closes: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Build ``feature_rows`` output from daily closes, without a shuffle if they are already partitioned by stock."""
    complete_df = _with_features(closes, features).dropna(
        subset=["close_price", *features.lags, *features.averages]
    )
    return complete_df.select("trade_date", "stock", "close_price", *features.names)


def feature_rows(
    prices: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Build the model input table: one row per stock and day whose close and features are all present."""
    return build_complete_features(by_stock(daily_closes(prices)), features)


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute two lags and the mean of the three preceding prices, dropping quotes with fewer than three before them.

    The number of quotes per stock is unbounded, so high-volume stocks are processed in slices to limit skew.
    """

    def build_window_columns(window):
        return {
            "price_lag_1": F.lag("price", 1).over(window),
            "price_lag_2": F.lag("price", 2).over(window),
            "price_ma_3": preceding_mean("price", 3, window),
        }

    order_cols = ("quoted_at", "tick_id")
    quotes = with_even_slices(
        deduplicate_ticks(ticks, "quoted_at"), order_cols, like=ticks
    )
    features_df = sliced_window(
        quotes, order_cols, F.col("slice_no"), 3, build_window_columns
    )
    return features_df.filter(F.col("price_ma_3").isNotNull()).drop("slice_no")
