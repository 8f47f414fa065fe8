"""Completeness checks for the price table and the quote feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.functions.dates import (
    count_business_days,
    count_weekday,
    day_name,
    is_business_day,
    weekend_adjusted_horizon,
)
from pricepanel.operators.bars import (
    deduplicate_ticks,
    filter_finite_ticks,
    with_trade_date,
)
from pricepanel.operators.series import date_window, unbounded_frame

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles are within 1 / RANK_ACCURACY of the true rank.
RANK_ACCURACY = 1000


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise ValueError unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))


def find_first_unmet_requirement(
    expected_df: DataFrame, requirements: Mapping[str, DataFrame]
) -> DataFrame:
    """Return expected keys missing from any of ``requirements``, naming the first unmet requirement as ``reason``."""
    join_keys = expected_df.columns
    for name, df in requirements.items():
        expected_df = expected_df.join(
            df.select(join_keys).distinct().withColumn(name, F.lit(True)),
            join_keys,
            "left",
        )
    reason = F.coalesce(*(F.when(F.col(name).isNull(), name) for name in requirements))
    return expected_df.select(*join_keys, reason.alias("reason")).dropna(
        subset="reason"
    )


def price_count_metrics() -> list[Column]:
    """Return aggregates counting rows, missing closes and zero closes, for use with ``observe`` when writing prices."""
    close = F.col("close_price")
    return [
        F.count("*").alias("price_rows"),
        F.count_if(close.isNull() | F.isnan(close)).alias("missing_closes"),
        F.count_if(close == 0).alias("zero_closes"),
    ]


def profile_prices(prices: DataFrame) -> DataFrame:
    """Count rows, duplicates, missing closes, zero closes and weekend rows, per stock and in total."""
    close = F.col("close_price")
    rows_per_day = F.col("copies")
    daily_counts = prices.groupBy("stock", "trade_date").agg(
        F.count("*").alias("copies"),
        F.count_if(close.isNull() | F.isnan(close)).alias("missing"),
        F.count_if(close == 0).alias("zeros"),
    )
    counts = {
        "stocks": F.lit(1).cast("bigint"),
        "row_count": F.sum(rows_per_day),
        "repeated_rows": F.sum(rows_per_day - 1),
        "missing_closes": F.sum("missing"),
        "zero_closes": F.sum("zeros"),
        "weekend_rows": F.sum(
            F.when(is_business_day("trade_date"), 0).otherwise(rows_per_day)
        ),
    }
    per_stock = daily_counts.groupBy("stock").agg(
        *(value.alias(name) for name, value in counts.items()),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    total = per_stock.agg(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in counts),
        F.min("first_date"),
        F.max("last_date"),
    )
    return per_stock.select(F.lit(False).alias("is_total"), "*").union(
        total.select(F.lit(True), F.lit("ALL"), "*")
    )


def compute_weekday_coverage(closes: DataFrame) -> DataFrame:
    """Compare observed days with calendar days for each day of the week within each stock's date range."""
    date_ranges = closes.groupBy("stock").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.array(
            *(F.count_if(F.weekday("trade_date") == day) for day in range(7))
        ).alias("observed"),
    )
    day = F.col("day_of_week")
    return (
        date_ranges.select(
            "*", F.posexplode_outer("observed").alias("day_of_week", "observed_days")
        )
        .select(
            "stock",
            day,
            day_name(day).alias("day_name"),
            count_weekday(day, "first_date", "last_date").alias("calendar_days"),
            "observed_days",
        )
        .withColumn("coverage", F.try_divide("observed_days", "calendar_days"))
    )


def find_observation_gaps(closes: DataFrame) -> DataFrame:
    """Find business-day gaps in each stock's closes and count the missing days on which other stocks traded."""
    missing_weekdays = count_business_days("previous_date", F.date_sub("next_date", 1))
    gaps = (
        closes.select(
            "stock",
            F.lag("trade_date").over(date_window()).alias("previous_date"),
            F.col("trade_date").alias("next_date"),
        )
        .withColumn("missing_weekdays", missing_weekdays)
        .filter(F.col("missing_weekdays") > 0)
    )
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    market_days = (
        closes.select(F.col("trade_date").alias("market_day"))
        .filter(is_business_day("market_day"))
        .distinct()
    )
    gap_dates = gaps.withColumn(
        "day",
        F.explode(
            F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))
        ),
    )
    return (
        gap_dates.join(
            F.broadcast(market_days), F.col("day") == F.col("market_day"), "left"
        )
        .groupBy(
            "stock",
            "previous_date",
            "next_date",
            F.datediff("next_date", "previous_date").alias("gap_days"),
            "missing_weekdays",
        )
        .agg(F.count("market_day").cast("int").alias("missing_market_days"))
    )


def count_horizon_trading_days(closes: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Count expected, possible and observed trading days for each horizon ending on a stock's latest close."""
    with_last_date = closes.withColumn(
        "last_date", F.max("trade_date").over(unbounded_frame(date_window()))
    )
    horizon_aggs = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.col("last_date"),
            F.lit(weekend_adjusted_horizon(days)).alias("adjusted_days"),
            count_business_days(F.date_sub("last_date", days), "last_date").alias(
                "weekdays"
            ),
            F.count_if(F.datediff("last_date", "trade_date") < days)
            .cast("int")
            .alias("observed_days"),
        )
        for days in horizons
    ]
    return (
        with_last_date.groupBy("stock", "last_date")
        .agg(F.array(*horizon_aggs).alias("spans"))
        .select("stock", F.inline_outer("spans"))
    )


def estimate_tick_quartiles(ticks: DataFrame) -> DataFrame:
    """Compute the exact count, min and max of each stock's quotes, and approximate quartiles from mergeable sketches."""
    summary = (
        deduplicate_ticks(ticks)
        .groupBy("stock")
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("min_price"),
            F.percentile_approx("price", [0.25, 0.5, 0.75], RANK_ACCURACY).alias(
                "quartiles"
            ),
            F.max("price").alias("max_price"),
        )
    )
    quartiles = (
        F.col("quartiles")[i].alias(name)
        for i, name in enumerate(("q1", "median_price", "q3"))
    )
    return summary.select("stock", "n", "min_price", *quartiles, "max_price")


def estimate_feed_coverage(ticks: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct stocks and stock-days per month; the ``all`` row merges the HLL sketches."""
    dated_df = with_trade_date(filter_finite_ticks(ticks))
    monthly_sketches = dated_df.groupBy(
        F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg(F.xxhash64("stock"), SKETCH_BITS).alias("stocks"),
        F.hll_sketch_agg(F.xxhash64("stock", "trade_date"), SKETCH_BITS).alias(
            "stock_days"
        ),
    )
    sketch_cols = ("stocks", "stock_days")
    monthly_df = monthly_sketches.select(
        F.format_string("%04d-%02d", F.year("month"), F.month("month")).alias("period"),
        "deliveries",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
    )
    overall_df = monthly_sketches.agg(
        F.lit("all"),
        F.coalesce(F.sum("deliveries"), F.lit(0)),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)) for name in sketch_cols),
    )
    return monthly_df.union(overall_df)
