"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size() -> None:
    """Limit Arrow batches to 1 MB instead of 64 MB, unless the session already sets a limit.

    Text data fills every batch to the limit, so both the JVM and Python would otherwise allocate and free several
    64 MB buffers per batch.
    """
    conf = SparkSession.active().conf
    if conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(MAX_BATCH_BYTES_KEY, "1m")


def utf8(name: str) -> Column:
    """Cast a text column to bytes, treating null as empty, so tasks skip decoding and tolerate invalid UTF-8."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def cells(column: pa.Array) -> Iterator:
    """Iterate over an Arrow column's values. Integer lists are returned as NumPy arrays, empty if null."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return (
            scalar.values.to_numpy() if scalar.is_valid else np.empty(0, np.int64)
            for scalar in column
        )
    return (scalar.as_py() for scalar in column)


def make_batched_udf(row_func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a per-document function in a UDF that transfers data in Arrow batches."""
    set_default_arrow_batch_size()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns):
        return pa.array(
            [row_func(*row) for row in zip(*map(cells, columns))], arrow_type
        )

    # Mark as nondeterministic, or the optimiser inlines the UDF into filters on its result and reads each text twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and flatten its fields into columns, replacing any columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Hash-join ``df`` to an aggregate with one or a few rows per ``join_key``, splitting skewed keys across tasks.

    AQE only splits a skewed join if both sides come directly from a shuffle, which is not true of an aggregate
    already partitioned by the join key. Wrapping the keys in arrays forces Spark to shuffle it again.
    """
    right_key = unique_column_name(df, join_key)
    right_df = agg_df.withColumnRenamed(join_key, right_key).hint("shuffle_hash")
    return df.join(right_df, F.array(join_key) == F.array(right_key), how).drop(
        right_key
    )
