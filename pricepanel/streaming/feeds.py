"""Read input directories as streams and replay archived tables through streaming jobs."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricepanel.sources.schemas import INPUT_SCHEMAS
from pricepanel.sources.warehouse import Warehouse, read_input

DEFAULT_NUM_BATCHES = 3

# The column that determines arrival order for each feed.
ARRIVAL_COLUMNS = {
    "price_ticks": "published_at",
    "raw_prices": "trade_date",
    "forecast_log": "run_date",
}


def read_feed(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of the input table ``name``.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to rate-limit a backlog.
    """
    return spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    store: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and a label for idempotent writes.

    On restart, Spark retries the incomplete batch with the same label and tables skip writes that are
    already committed, giving exactly-once semantics. The checkpoint and the tables must therefore
    stay in sync: to start from scratch, use a new warehouse.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{job_name}")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{job_name}-{batch_id}")
    )


def build_batch_date_filter(batch_df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching rows whose ``date_col`` value appears in the batch.

    Dates have low cardinality, so they are collected and inlined as literals to enable data skipping.
    """
    days = batch_df.agg(F.collect_set(F.unix_date(date_col))).first()[0]
    return F.expr(
        f"{date_col} IN ({', '.join(f'date_from_unix_date({day})' for day in days or ['NULL'])})"
    )


def _assign_batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Bucket arrival dates into contiguous ranges with roughly equal row counts."""
    day = F.coalesce(F.unix_date(F.col(arrival_col).cast("date")), F.lit(0))
    quantiles = F.lit([i / num_batches for i in range(1, num_batches)]).cast(
        "array<double>"
    )
    # Exact percentiles keep batches deterministic across restarts and need only one counter per date.
    boundaries = (
        df.groupBy(day.alias("day"))
        .count()
        .agg(F.percentile("day", quantiles, F.col("count")))
        .first()[0]
    )
    return sum(
        ((day > boundary).cast("int") for boundary in boundaries or []), F.lit(0)
    )


def _stage(store: Warehouse, data_dir: str, name: str, num_batches: int) -> str:
    """Write the unstaged rows of an archived input to a staging table, partitioned by batch number.

    Returns a glob pattern matching the commit directories that contain the batch partitions.
    """
    staging_table = store.partitioned(f"inbox/{name}", "delivery")
    df = read_input(store.spark, data_dir, name)
    staged_paths = [commit.path for commit in staging_table.commits()]
    if staged_paths:
        df = df.exceptAll(
            store.spark.read.schema(df.schema).parquet(
                *staged_paths, recursiveFileLookup=True
            )
        )
    if not (staged_paths and df.isEmpty()):
        batched_df = df.withColumn(
            "delivery", _assign_batch_number(df, ARRIVAL_COLUMNS[name], num_batches)
        )
        # Rebalance by arrival time so each batch spans multiple files and can be read in parallel.
        staging_table.append(batched_df.hint("rebalance", ARRIVAL_COLUMNS[name]))
    return f"{staging_table.path}/{_glob_alternation(commit.path.rpartition('/')[2] for commit in staging_table.commits())}"


def _glob_alternation(names: Iterable) -> str:
    return "{" + ",".join(map(str, names)) + "}"


def replay(
    store: Warehouse,
    data_dir: str,
    build_writer: Callable[..., DataStreamWriter],
    feeds: Mapping[str, str],
    num_batches: int,
) -> None:
    """Replay archived input tables through a streaming job in arrival order, e.g. for a backfill.

    ``feeds`` maps the stream arguments of ``build_writer`` to input table names. Staged partitions are exposed
    one at a time, each as one micro-batch, so a higher ``num_batches`` gives smaller batches. Each row is staged
    only once per warehouse: calling again resumes an interrupted replay and then processes any new rows.
    """
    if num_batches < 1:
        raise ValueError(f"At least one delivery is needed, got {num_batches}")
    staged_globs = {
        name: _stage(store, data_dir, name, num_batches) for name in feeds.values()
    }
    for num_visible in range(1, num_batches + 1):
        batch_glob = (
            "*" if num_visible == num_batches else _glob_alternation(range(num_visible))
        )
        streams = {
            key: read_feed(store.spark, f"{staged_globs[name]}/*={batch_glob}", name)
            for key, name in feeds.items()
        }
        build_writer(**streams, store=store).trigger(
            availableNow=True
        ).start().awaitTermination()
