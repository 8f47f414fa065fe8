"""Jobs that maintain the price archive and read only the partitions they need."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators.evaluation import (
    actuals,
    compute_daily_errors,
    forecasts_ahead,
)
from pricepanel.operators.features import build_complete_features
from pricepanel.operators.quality import price_count_metrics
from pricepanel.operators.series import daily_closes
from pricepanel.plans.stages import log_write_metrics
from pricepanel.sources.archive import ArchiveTransaction, PriceArchive, month_start
from pricepanel.sources.schemas import STOCK_DAY_KEY
from pricepanel.sources.warehouse import Warehouse, read_input


def archive_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: dt.date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the daily closes and their features to ``price_archive`` and return a summary of each archived month.

    Every input month, or only the one containing ``month``, is inserted or fully overwritten. Other months are
    unchanged, so after changing a month's last closes, archive the next month too to refresh its lag features.
    Row, missing-close and zero counts are collected during the write, reconciled with the data read back, and
    appended to ``write_log``. A directory with an archive can be the ``data_dir`` of any job on daily closes.
    """
    warehouse = Warehouse(spark, out_dir)
    prices_df = read_input(spark, data_dir, "raw_prices")
    archive = PriceArchive.open(spark, warehouse.folder, buckets)
    input_counts = dict(prices_df.groupBy(month_start()).count().collect())
    months = [
        start
        for start in input_counts
        if month is None or start == month.replace(day=1)
    ]
    if not months:
        return archive.manifest.read().drop("batch", "buckets")

    transaction = ArchiveTransaction(archive, months)
    write_metrics = transaction.write_prices(
        daily_closes(prices_df.filter(_month_predicate(months)))
    )

    # Compute lags from the archived history, falling back to the input for earlier months not yet archived.
    history_df = transaction.archive.by_stock().filter(
        F.col("trade_date") <= F.last_day(F.lit(max(months)))
    )
    if unarchived_months := [
        start
        for start in input_counts
        if start < max(months) and start not in transaction.archive.months
    ]:
        history_df = history_df.unionByName(
            daily_closes(prices_df.filter(_month_predicate(unarchived_months)))
        )
    features_df = transaction.write_features(
        build_complete_features(history_df).filter(_month_predicate(months))
    )

    summaries = _summarize_months(
        transaction.archive.prices(months), features_df, input_counts
    )
    if (
        read_metrics := {
            name: sum(row[name] for row in summaries) for name in write_metrics
        }
    ) != write_metrics:
        raise RuntimeError(
            f"The archive was left as it was: {write_metrics} were written, but {read_metrics} read back"
        )
    manifest_df = transaction.commit(summaries)
    log_write_metrics(warehouse, "price_archive", write_metrics)
    return manifest_df.drop("batch", "buckets")


def score_archived_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trade_date: dt.date | None = None,
) -> DataFrame:
    """Score the latest prior forecasts against the archived closes, for ``trade_date`` or all forecast dates.

    Returns the same rows as ``backfill_performance_log``, but reads only the month partitions for those dates.
    If neither ``data_dir`` nor ``out_dir`` has an archive yet, one is created in ``out_dir`` first.
    """
    warehouse_dir = Warehouse(spark, out_dir).folder
    if not (archive := PriceArchive.open(spark, data_dir)).months:
        if not PriceArchive.open(spark, warehouse_dir).months:
            archive_price_history(spark, data_dir, warehouse_dir)
        archive = PriceArchive.open(spark, warehouse_dir)
    forecasts_df = read_input(spark, data_dir, "forecast_log")
    if trade_date:
        forecasts_df = forecasts_df.filter(F.col("trade_date") == trade_date)
        closes_df = archive.prices_on(trade_date)
    else:
        closes_df = archive.prices_on_days_of(
            forecasts_df.filter(F.col("run_date") < F.col("trade_date"))
        )
    return compute_daily_errors(
        forecasts_ahead(forecasts_df).join(actuals(closes_df), STOCK_DAY_KEY)
    )


def _month_predicate(months: list[dt.date]) -> Column:
    """Match rows in ``months``. The date range enables predicate pushdown, which the month check alone does not."""
    return F.col("trade_date").between(
        min(months), F.last_day(F.lit(max(months)))
    ) & month_start().isin(months)


def _summarize_months(
    prices: DataFrame, features: DataFrame, input_counts: Mapping[dt.date, int]
) -> list[dict]:
    feature_counts = dict(features.groupBy("month_start").count().collect())
    summaries_df = prices.groupBy("month_start").agg(
        *price_count_metrics(),
        F.count_distinct("stock").alias("stocks"),
        # Count days with a bitmask to avoid a second distinct count, for which Spark would duplicate every row.
        F.expr("bit_count(bit_or(shiftleft(1L, day(trade_date))))").alias(
            "trade_dates"
        ),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
    )
    return [
        dict(
            row.asDict(),
            received_rows=input_counts[row.month_start],
            feature_rows=feature_counts.get(row.month_start, 0),
        )
        for row in summaries_df.collect()
    ]
