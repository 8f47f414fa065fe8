"""Price and feature storage optimized for two access patterns: by date and by stock.

    price_archive/prices/batch=<name>/month_start=<date>/
    price_archive/features/batch=<name>/month_start=<date>/
    price_archive/by_stock/batch=<name>/year=<year>/        bucketed by stock, sorted by stock and date
    price_archive/manifest/

Each transaction writes a new batch. The manifest is written last and maps each month to its batch, so readers
see all three tables change atomically and nothing is overwritten.
"""

import datetime as dt
import hashlib
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.operators.quality import price_count_metrics
from pricepanel.session import get_compute_partition_count
from pricepanel.sources.paths import qualify_path
from pricepanel.sources.schemas import INPUT_SCHEMAS, STOCK_DAY_KEY
from pricepanel.sources.tables import Table

PRICES_SCHEMA = INPUT_SCHEMAS["raw_prices"]
FEATURES_SCHEMA = f"""{PRICES_SCHEMA}, day_of_month int, day_of_week int, week_of_month int, month int, quarter int, year int,
    close_lag_1 double, close_lag_2 double, close_ma_3 double"""
MANIFEST_SCHEMA = """month_start date, received_rows bigint, price_rows bigint, stocks bigint, trade_dates bigint,
    missing_closes bigint, zero_closes bigint, min_close double, max_close double, feature_rows bigint,
    batch string, buckets int"""


def month_start() -> Column:
    return F.trunc("trade_date", "month").alias("month_start")


@dataclass(frozen=True)
class PriceArchive:
    """A snapshot of the archive at one manifest version. ``months`` holds the manifest rows, at most twelve per year."""

    spark: SparkSession
    folder: str
    months: Mapping[dt.date, Mapping]
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, num_buckets: int | None = None
    ) -> Self:
        """Open the archive under ``data_dir``, or return an empty archive if none exists.

        ``num_buckets`` is fixed by the first commit. It defaults to the number of tasks that per-stock jobs use.
        """
        if num_buckets is not None and num_buckets < 1:
            raise ValueError(f"At least one bucket is needed, got {num_buckets}")
        empty = cls(
            spark,
            qualify_path(spark, f"{data_dir}/price_archive"),
            {},
            num_buckets or get_compute_partition_count(spark),
        )
        if not (rows := empty.manifest.exists() and empty.manifest.read().collect()):
            return empty
        if num_buckets not in (None, rows[0].buckets):
            raise ValueError(
                f"The archive has {rows[0].buckets} buckets, not {num_buckets}"
            )
        return replace(
            empty,
            months={row.month_start: row.asDict() for row in rows},
            buckets=rows[0].buckets,
        )

    @property
    def manifest(self) -> Table:
        return Table(self.spark, f"{self.folder}/manifest", MANIFEST_SCHEMA)

    def prices(self, months: Collection[dt.date] | None = None) -> DataFrame:
        """Read closes for the given months (all by default), including the ``month_start`` partition column."""
        return self._by_month(
            "prices",
            PRICES_SCHEMA,
            self.months if months is None else self.months.keys() & months,
        )

    def features(self, months: Collection[dt.date] | None = None) -> DataFrame:
        """Read feature rows for the given months (all by default), including the ``month_start`` partition column."""
        non_empty_months = {
            month for month, row in self.months.items() if row["feature_rows"]
        }
        return self._by_month(
            "features",
            FEATURES_SCHEMA,
            (
                non_empty_months
                if months is None
                else non_empty_months.intersection(months)
            ),
        )

    def prices_on(self, day: dt.date) -> DataFrame:
        """Read one day's closes without listing or scanning other month partitions."""
        return (
            self.prices([day.replace(day=1)])
            .filter(F.col("trade_date") == day)
            .drop("month_start")
        )

    def features_on(self, day: dt.date) -> DataFrame:
        return (
            self.features([day.replace(day=1)])
            .filter(F.col("trade_date") == day)
            .drop("month_start")
        )

    def prices_on_days_of(self, df: DataFrame) -> DataFrame:
        """Read closes for the trade dates in ``df``, using dynamic partition pruning to skip other months."""
        # Dynamic partition pruning requires a filter on this side of the join. One row per date keeps the broadcast small.
        trade_dates = (
            df.filter(F.col("trade_date") >= F.lit(min(self.months, default=None)))
            .select("trade_date")
            .distinct()
        )
        join_keys = F.broadcast(trade_dates.select(month_start(), "trade_date"))
        return (
            self.prices()
            .join(join_keys, join_keys.columns, "left_semi")
            .drop("month_start")
        )

    def by_stock(self) -> DataFrame:
        """Read all closes as a bucketed table, so grouping or joining by stock needs no shuffle.

        Bucketing metadata exists only in a catalog, so this registers an external table in the session catalog.
        """
        latest_batch_by_year = {
            month.year: row["batch"]
            for month, row in sorted(
                self.months.items(), key=lambda item: item[1]["batch"]
            )
        }
        partition_specs = " ".join(
            f"PARTITION (year = {year}) LOCATION {_quote_sql_string(f'{self.folder}/by_stock/batch={batch}/year={year}')}"
            for year, batch in sorted(latest_batch_by_year.items())
        )
        if not partition_specs:
            return self.prices().drop("month_start")
        table_name = _table_name(partition_specs)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({PRICES_SCHEMA}, year int) USING parquet PARTITIONED BY (year)
            CLUSTERED BY (stock) SORTED BY (stock, trade_date) INTO {self.buckets} BUCKETS
            LOCATION {_quote_sql_string(f"{self.folder}/by_stock")}"""
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(table_name).drop("year")

    def _by_month(
        self, table: str, schema: str, months: Collection[dt.date]
    ) -> DataFrame:
        schema = f"{schema}, batch string, month_start date"
        base_path = f"{self.folder}/{table}"
        if not months:
            return self.spark.createDataFrame([], schema).limit(0).drop("batch")
        partition_paths = [
            f"{base_path}/batch={self.months[month]['batch']}/month_start={month}"
            for month in months
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            .drop("batch")
        )


class ArchiveTransaction:
    """A set of writes that add or replace month partitions. None are visible to readers until ``commit``."""

    def __init__(self, archive: PriceArchive, months: Collection[dt.date]):
        self._spark, self._months = archive.spark, months
        self._batch = (
            f"{len(archive.manifest.commits()) + 1:08d}_{uuid.uuid4().hex[:8]}"
        )
        self._entry = {"batch": self._batch, "buckets": archive.buckets}
        # The pending snapshot. Each of its tables is readable as soon as this transaction has written it.
        self.archive = replace(
            archive, months={**archive.months, **dict.fromkeys(months, self._entry)}
        )

    def write_prices(self, closes: DataFrame) -> dict[str, int]:
        """Write the transaction's daily closes in both layouts and return the observed count metrics.

        In the bucketed layout, only the affected years are rewritten.
        """
        observation = Observation()
        # Observe after the last shuffle so that rows are not double-counted if tasks rerun after executor loss.
        self._write_by_month(
            "prices",
            _rebalance_by_month(closes).observe(observation, *price_count_metrics()),
        )

        affected_years = {month.year for month in self._months}
        prices = self.archive.prices(
            [month for month in self.archive.months if month.year in affected_years]
        )
        # One task per bucket produces a single sorted file per bucket and year.
        repartitioned = prices.drop("month_start").repartition(
            self.archive.buckets, "stock"
        )
        writer = repartitioned.withColumn(
            "year", F.year("trade_date")
        ).write.partitionBy("year")
        table_name = _table_name(self._path("by_stock"))
        bucketed_writer = writer.bucketBy(self.archive.buckets, "stock").sortBy(
            *STOCK_DAY_KEY
        )
        bucketed_writer.saveAsTable(table_name, "parquet", path=self._path("by_stock"))
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        self._spark.sql(f"DROP TABLE {table_name}")
        return observation.get

    def write_features(self, df: DataFrame) -> DataFrame:
        """Write the transaction's feature rows and return the stored rows."""
        self._write_by_month(
            "features",
            _rebalance_by_month(df.select(StructType.fromDDL(FEATURES_SCHEMA).names)),
        )
        return self._spark.read.schema(f"{FEATURES_SCHEMA}, month_start date").parquet(
            self._path("features")
        )

    def commit(self, summaries: Collection[Mapping]) -> DataFrame:
        """Upsert ``summaries``, one per written month, into the manifest and return the full manifest."""
        months = self.archive.months | {
            row["month_start"]: {**row, **self._entry} for row in summaries
        }
        manifest = self._spark.createDataFrame(list(months.values()), MANIFEST_SCHEMA)
        return self.archive.manifest.replace(manifest.hint("rebalance"))

    def _path(self, table: str) -> str:
        return f"{self.archive.folder}/{table}/batch={self._batch}"

    def _write_by_month(self, table: str, df: DataFrame) -> None:
        # Sort by date so that Parquet statistics let scans skip other days within a month.
        sorted_df = df.sortWithinPartitions("month_start", "trade_date", "stock")
        sorted_df.write.partitionBy("month_start").parquet(self._path(table))


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month. Unlike repartitioning, this splits a month that is too large for one task."""
    return df.select("*", month_start()).hint("rebalance", "month_start")


def _table_name(key: str) -> str:
    return f"price_archive_{hashlib.sha256(key.encode()).hexdigest()[:24]}"


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
