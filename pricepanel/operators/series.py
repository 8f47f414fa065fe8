"""Daily price series, the input to most jobs.

``daily_closes`` deduplicates before anything is grouped by stock. It uses map-side aggregation and
shuffles by stock *and* day, so a hot stock or a heavily duplicated row does not cause skew. After that
a stock has at most one row per calendar day, which bounds every per-stock window, array and model
fit in this package: a century is 36,525 rows, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricepanel.functions.numbers import finite_or_null, is_finite, to_cents
from pricepanel.functions.symbols import symbol_to_ticker
from pricepanel.session import get_compute_partition_count


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by stock and any additional ``keys``, ordered by trade date."""
    return Window.partitionBy("stock", *keys).orderBy("trade_date")


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition. Keeping the ordering lets Spark evaluate it in the same pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return a frame over all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def by_stock(df: DataFrame) -> DataFrame:
    """Repartition daily rows by stock across all tasks, so later per-stock steps need no further shuffle."""
    return df.repartition(get_compute_partition_count(df.sparkSession), "stock")


def daily_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate to one row per stock and day. Non-finite closes become null, but their rows are kept."""
    return prices.groupBy("stock", "trade_date").agg(
        F.max(finite_or_null("close_price")).alias("close_price")
    )


def get_valid_closes(prices: DataFrame) -> DataFrame:
    """Filter to finite closes and deduplicate to one row per stock and day."""
    return daily_closes(prices.filter(is_finite("close_price")))


def convert_closes_to_cents(closes: DataFrame) -> DataFrame:
    """Replace ``close_price`` with ``cents`` so that sums and comparisons are exact."""
    return closes.withColumn("cents", to_cents("close_price")).drop("close_price")


def max_subquery(df: DataFrame, column: str = "trade_date") -> Column:
    """Return the maximum of a column as a scalar subquery, which is computed once per query."""
    return df.select(F.max(column)).scalar()


def filter_trailing_period(
    df: DataFrame, days: int, end_date: Column | None = None
) -> DataFrame:
    """Filter to the ``days`` days ending on ``end_date``, which defaults to the latest date in ``df``."""
    if days < 1:
        raise ValueError(f"The period must be at least one day, got {days}")
    return df.filter(
        F.col("trade_date")
        > F.date_sub(max_subquery(df) if end_date is None else end_date, days)
    )


def last_rows(
    df: DataFrame, num_rows: int, date_column: str = "trade_date"
) -> DataFrame:
    """Return the latest ``num_rows`` rows per stock. Spark also applies the limit before the shuffle."""
    newest_first = Window.partitionBy("stock").orderBy(F.desc(date_column))
    return (
        df.withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= num_rows)
        .drop("age")
    )


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Filter to a symbol given without its exchange suffix. Return all rows if no symbol is given."""
    return (
        df.filter(F.col("stock") == symbol_to_ticker(F.lit(symbol))) if symbol else df
    )


def get_head_and_tail(closes: DataFrame, num_rows: int) -> DataFrame:
    """Return each stock's first and last ``num_rows`` rows with row numbers. A row can appear in both sets."""
    numbered_df = closes.withColumns(
        {
            "row_no": F.row_number().over(date_window()),
            "n": F.count("*").over(unbounded_frame(date_window())),
        }
    )
    row_no = F.col("row_no")
    edge_labels = F.array(
        F.when(row_no <= num_rows, "head"),
        F.when(row_no > F.col("n") - num_rows, "tail"),
    )
    return numbered_df.select(
        "stock",
        F.explode(edge_labels).alias("edge"),
        row_no.cast("bigint"),
        "trade_date",
        "close_price",
    ).filter(F.col("edge").isNotNull())
