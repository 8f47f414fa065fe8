"""An append-only CSV log that skips entries whose keys are already stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pricepanel.session import materialize
from pricepanel.sources.paths import glob_paths
from pricepanel.sources.tables import CsvTable


class CsvLog(CsvTable):
    """A CSV log partitioned by the date of its first column, which must be a timestamp.

    Each batch is deduplicated on ``keys`` against only the date partitions it touches.
    String columns are never null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        header: Sequence[str],
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, header, **options)
        self.keys = list(keys)

    def append_new(self, df: DataFrame) -> DataFrame:
        """Atomically append rows with new keys and return them as stored. ``df`` must already be deduplicated."""
        df = materialize(df)
        batch_days = {
            f"day={day}"
            for (day,) in df.select(F.to_date(self.schema.names[0]))
            .distinct()
            .collect()
        }
        committed = {commit.path for commit in self.commits()}
        partitions = (
            path.rpartition("/")
            for path in glob_paths(self.spark, f"{self.path}/*/day=*")
        )
        if paths := [
            f"{commit}/{day}"
            for commit, _, day in partitions
            if commit in committed and day in batch_days
        ]:
            df = df.join(self._load(paths), self.keys, "left_anti")
        rebalanced_df = df.withColumn("day", F.to_date(self.schema.names[0])).hint(
            "rebalance", "day"
        )
        return self.append(rebalanced_df)

    def _load(self, paths: list[str]) -> DataFrame:
        # The CSV reader parses empty strings as null, so restore them.
        return super()._load(paths).fillna("")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df.withColumn("day", F.to_date(self.header[0])))
            .partitionBy("day")
        )
