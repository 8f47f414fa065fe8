"""Input readers and output table definitions shared by jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricepanel.models.ensemble import pack_rows
from pricepanel.session import new_scratch_path, run_concurrently
from pricepanel.sources.archive import PriceArchive
from pricepanel.sources.csv_files import read_price_csv
from pricepanel.sources.paths import glob_paths
from pricepanel.sources.schemas import (
    CURRENT_SLOT,
    INPUT_SCHEMAS,
    RUN_METRICS_TYPE,
    RUN_PARAMS_TYPE,
    STOCK_DAY_KEY,
)
from pricepanel.sources.tables import CsvTable, KeyedTable, PartitionedTable, Table

STORED_PRICES_SCHEMA = (
    INPUT_SCHEMAS["raw_prices"]
    + ", fetched_at timestamp_ntz, revision_id bigint, outcome string"
)
RUNS_SCHEMA = f"run_id string, experiment string, stock string, run_params {RUN_PARAMS_TYPE}, run_metrics {RUN_METRICS_TYPE}"
OVERWRITE_KEYS = {
    "forecast_log": ("run_date",),
    "backtest_points": ("stock", "model_type", "training_date"),
}

# CSV options for a lossless round trip: quotes are escaped by doubling, there is no other escape
# character (NUL is one by default), and whitespace and line breaks inside a field are preserved.
VERBATIM_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Warehouse:
    """The tables under one output directory, which defaults to a new path in the shared scratch space.

    Tables shared across jobs are exposed as attributes. Open job-specific tables with
    ``table``, ``keyed`` or ``partitioned``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)

        # These match the names and columns of input tables, so downstream jobs can read them as inputs.
        self.raw_prices = self.keyed("raw_prices", STOCK_DAY_KEY, STORED_PRICES_SCHEMA)
        self.saved_models = self.keyed("saved_models", ("model_type", "stock", "slot"))
        self.model_versions = self.keyed(
            "model_versions",
            ("registry", "stock", "version_no"),
            INPUT_SCHEMAS["model_versions"],
        )
        self.forecast_log = self.partitioned("forecast_log", "run_date")
        self.backtest_points = self.partitioned("backtest_points", "training_date")

        self.features = self.keyed("features", STOCK_DAY_KEY)
        self.runs = self.keyed("runs", ("run_id",), RUNS_SCHEMA)
        self.raw_prices_csv = CsvTable(
            spark,
            self.path("raw_prices_csv"),
            INPUT_SCHEMAS["raw_prices"],
            header=("DATE", "STOCK", "CLOSE"),
        )
        self.feedback_log = CsvTable(
            spark,
            self.path("feedback_log"),
            INPUT_SCHEMAS["feedback_notes"],
            header=("Date", "Feedback"),
            **VERBATIM_CSV_OPTIONS,
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def keyed(
        self, name: str, keys: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, schema)

    def partitioned(
        self, name: str, partition_col: str, schema: str | None = None
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_col, schema)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return each as stored."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    lambda name: self.table(name).replace(tables[name]),
                    tables,
                ),
            )
        )


def merge_with_stored(
    source_df: DataFrame | None, store: Warehouse, name: str
) -> DataFrame | None:
    """Merge a source table with the warehouse table of the same name.

    Stored models are unioned with the source models. Stored forecast runs and backtests replace only the
    source rows that match on ``OVERWRITE_KEYS``. Any other stored table replaces its source entirely.
    """
    table = getattr(store, name, None)
    if not (table and table.exists()):
        return source_df
    stored_df = table.read().select(
        *StructType.fromDDL(INPUT_SCHEMAS[name]).names,
        *["slot"] * (name == "saved_models"),
    )
    if source_df is None:
        return stored_df
    if name == "saved_models":
        serialized_nodes = F.arrow_udf(_serialize_nodes, "binary")("nodes")
        return stored_df.unionByName(
            source_df.withColumns(
                {"nodes": serialized_nodes, "slot": F.lit(CURRENT_SLOT)}
            )
        )
    if name in OVERWRITE_KEYS:
        # A struct key makes the join null-safe, so null run dates match.
        join_key = F.struct(*OVERWRITE_KEYS[name])
        stored_keys_df = stored_df.select(join_key.alias("unit")).distinct()
        return stored_df.unionByName(
            source_df.join(stored_keys_df, join_key == F.col("unit"), "left_anti")
        )
    return stored_df


def _serialize_nodes(models: pa.Array) -> pa.Array:
    return pa.array(
        [pack_rows(pa.RecordBatch.from_struct_array(nodes.values)) for nodes in models],
        pa.binary(),
    )


def _read_source_table(
    spark: SparkSession, data_dir: str, name: str, reader: DataFrameReader
) -> DataFrame | None:
    if name == "raw_prices" and glob_paths(spark, path := f"{data_dir}/{name}.csv"):
        return read_price_csv(spark, path)
    if glob_paths(spark, path := f"{data_dir}/{name}.parquet"):
        return reader.parquet(path)
    if name == "raw_prices" and (archive := PriceArchive.open(spark, data_dir)).months:
        return archive.by_stock()
    return None


def read_optional_input(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an input table like ``read_input``, but return None if it does not exist."""
    return merge_with_stored(
        _read_source_table(
            spark, data_dir, name, spark.read.schema(INPUT_SCHEMAS[name])
        ),
        Warehouse(spark, data_dir),
        name,
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Merges ``<data_dir>/<name>.parquet`` with any table of that name that upstream jobs wrote to
    ``data_dir``, so one job's ``out_dir`` can serve as the next job's ``data_dir``. Prices may also be
    read from ``raw_prices.csv`` or, as a last fallback, from a price archive.
    """
    if (df := read_optional_input(spark, data_dir, name)) is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    return df


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with its inferred schema for validation; the declared one would hide missing columns."""
    df = merge_with_stored(
        _read_source_table(spark, data_dir, name, spark.read),
        Warehouse(spark, data_dir),
        name,
    )
    return read_input(spark, data_dir, name) if df is None else df


def next_id(store: Warehouse, data_dir: str, id_col: str, *table_names: str) -> int:
    """Return the maximum ``id_col`` plus one, across the named source and stored tables in both directories."""
    dfs = (
        read_optional_input(store.spark, folder, name)
        for folder in {data_dir, store.folder}
        for name in table_names
    )
    id_dfs = [df.select(id_col) for df in dfs if df is not None]
    return (
        (id_dfs and reduce(DataFrame.union, id_dfs).agg(F.max(id_col)).first()[0]) or 0
    ) + 1
