"""Training samples: each stock's feature rows collected into one array, so that each model is fitted in a single task.

Feature rows are unique per stock and day, so array size is bounded by the date range. Folds and holdouts are
array slices, and each fit per candidate or fold adds one row instead of duplicating every daily row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.operators.features import DEFAULT_FEATURES, FeatureSet
from pricepanel.operators.series import by_stock
from pricepanel.operators.splits import fold_bounds


def collect_days_by_stock(
    df: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Return one row per stock with its ``days`` sorted by date, each a struct of date, close price and features."""
    day = F.struct("trade_date", "close_price", *features.names)
    return (
        by_stock(df)
        .groupBy("stock")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
    )


def join_without_broadcast(
    samples: DataFrame, other_df: DataFrame, join_key: str = "stock"
) -> DataFrame:
    """Sort-merge join samples or models to ``other_df``.

    Spark underestimates the size of arrays, so the hint prevents it from broadcasting them.
    """
    return samples.hint("merge").join(other_df, join_key)


def split_train_test(
    samples: DataFrame, test_rows: int, min_train_rows: int
) -> DataFrame:
    """Hold out each sample's last ``test_rows`` days as ``test_days``, dropping samples with too few training days."""
    if test_rows < 1:
        raise ValueError(f"At least one row must be held out, got {test_rows}")
    return samples.filter(
        F.size("days") >= test_rows + max(min_train_rows, 1)
    ).withColumns(
        {
            "test_days": F.slice("days", -test_rows, test_rows),
            "days": F.slice("days", 1, F.size("days") - test_rows),
        }
    )


def split_expanding_folds(samples: DataFrame, num_folds: int) -> DataFrame:
    """Return one row per sample and expanding-window fold, with that fold's ``days`` and ``test_days``.

    Samples with ``num_folds`` or fewer days are dropped.
    """
    folds_df = samples.filter(F.size("days") > num_folds).select(
        "*", F.inline(fold_bounds(F.size("days"), num_folds))
    )
    return folds_df.withColumns(
        {
            "test_days": F.slice("days", F.col("train_rows") + 1, F.col("test_rows")),
            "days": F.slice("days", 1, F.col("train_rows")),
        }
    ).drop("train_rows", "test_rows")
