"""Storage for the intermediate tables of multi-step operators, in the cluster's shared scratch directory."""

import contextlib
import itertools
import threading
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from pricepanel.session import new_scratch_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writers and readers each buffer a whole row group, and files can be split across tasks only at row group boundaries.
ROW_GROUP_BYTES = 8 << 20


class ScratchStore:
    """A new scratch directory of Parquet tables, each of which truncates lineage and survives executor loss.

    Tables that an operator's lazy result reads are left in place; the operator releases the others as it runs.
    """

    # Per session: the number of active writes, and the original cleanup setting to restore when they finish.
    _lock, _writes, _own_cleanup = threading.Lock(), Counter(), {}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads them back.

        Shuffle partitions are sized for the texts, so a narrow table would produce many small files. Pass a stored
        table of similar size as ``like`` to repartition ``rows`` evenly into the same number of files as that table.
        """
        if like is not None:
            rows = rows.repartition(len(like.inputFiles()))
        path = f"{self._folder}/{next(self._numbers)}"
        with self._discarding_shuffles():
            rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    @contextlib.contextmanager
    def _discarding_shuffles(self):
        """Temporarily enable shuffle cleanup; otherwise a finished write's shuffle files remain until the next JVM GC."""
        spark = self._spark
        with self._lock:
            self._writes[spark] += 1
            self._own_cleanup.setdefault(spark, spark.conf.get(SHUFFLE_CLEANUP_KEY))
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            with self._lock:
                self._writes[spark] -= 1
                if not self._writes[spark]:
                    del self._writes[spark]
                    spark.conf.set(SHUFFLE_CLEANUP_KEY, self._own_cleanup.pop(spark))
