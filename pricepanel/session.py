"""Spark session setup and access to the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # No stream here emits rows on a watermark advance alone, so empty micro-batches would only add overhead.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run on an externally configured session."""
    builder = SparkSession.builder.appName("pricepanel").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricepanel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pricepanel-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which must not be coalesced based on data size."""
    config_keys = (
        SHUFFLE_PARTITIONS_KEY,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(spark.conf.get(key, None) or 1) for key in config_keys),
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Collection,
    max_workers: int | None = None,
) -> list:
    """Run ``action`` for each item as concurrent Spark jobs to make use of idle task slots."""
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
