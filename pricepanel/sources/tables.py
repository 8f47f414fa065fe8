"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new numbered subdirectory and is committed once Spark writes its ``_SUCCESS``
marker. Files are never modified or deleted, so readers always see a consistent snapshot.
Concurrent writers to the same table are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from pricepanel.sources.paths import glob_paths

DELETED_COLUMN = "is_deleted"
COMPACTED_PREFIX = "folded-"

# Readers load thousands of rows per batch, up to one row group. When each row holds a serialized
# model, row groups must be small for a batch to fit in task memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size.row.check.min": 2,
    "parquet.page.size.row.check.max": 8,
}


class Commit(NamedTuple):
    """A completed write. A ``full`` commit supersedes all earlier ones; a ``part`` commit is incremental."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A Parquet table that supports overwrite and append.

    A write may have a label, such as a run or batch name, that acts as an idempotency key:
    writing the same label again is a no-op.
    """

    # Compact once there are this many incremental commits and they have more files than the base
    # commit, so a large table is rewritten only after a comparable amount of change.
    MIN_WRITES_TO_FOLD = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written_schema = None

    def commits(self) -> list[Commit]:
        commits = []
        for marker in glob_paths(self.spark, f"{self.path}/*/_SUCCESS"):
            if match := re.fullmatch(
                r"(.*/(\d+)_(full|part)_([\w.-]*)_[0-9a-f]+)/_SUCCESS", marker
            ):
                commits.append(Commit(int(match[2]), match[3], match[4], match[1]))
        return sorted(commits)

    def exists(self) -> bool:
        return bool(self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema reads as empty before its first write."""
        if live_commits := self._live_commits():
            return self._combine(live_commits)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def written_since(self, label: str | None) -> DataFrame | None:
        """Return the rows appended or upserted after the commit with this label.

        Returns None if the label is not found or the table has since been overwritten.
        """
        commits = [
            commit
            for commit in self.commits()
            if not commit.label.startswith(COMPACTED_PREFIX)
        ]
        if label not in (labels := [commit.label for commit in commits]):
            return None
        if not (newer := commits[labels.index(label) + 1 :]):
            return self.read().limit(0)
        return (
            None
            if any(commit.kind == "full" for commit in newer)
            else self._load([commit.path for commit in newer])
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._commit(df, "full", label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return its rows as stored."""
        return self._commit(df, "part", label)

    def compact(self, order: str) -> None:
        """Compact small commits once the thresholds are met. Sorting by a date column enables data skipping."""
        paths = [commit.path for commit in self._live_commits()]
        if len(paths) > self.MIN_WRITES_TO_FOLD and self._file_count(
            paths[1:]
        ) > self._file_count(paths[:1]):
            self.replace(
                self.read().sortWithinPartitions(order),
                f"{COMPACTED_PREFIX}{uuid.uuid4().hex[:8]}",
            )

    def superseded_folders(self) -> list[str]:
        """List the commit directories that new readers no longer need, for cleanup by a retention policy."""
        live_commits = self._live_commits()
        return [commit.path for commit in self.commits() if commit not in live_commits]

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == "full"),
                default=0,
            ) :
        ]

    def _file_count(self, paths: list[str]) -> int:
        return len(self._load(paths).inputFiles())

    def _commit(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        if committed_paths := [
            commit.path for commit in commits if label and commit.label == label
        ]:
            return self._load(committed_paths)
        commit_number = commits[-1].number + 1 if commits else 1
        path = f"{self.path}/{commit_number:08d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        self._save(df, path)
        self._written_schema = df.schema
        return self._load([path])

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return self._load([commit.path for commit in commits])

    def _reader(self) -> DataFrameReader:
        schema = self.schema or self._written_schema
        return self.spark.read.schema(schema) if schema else self.spark.read

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        return (
            writer.options(**SMALL_ROW_GROUP_OPTIONS)
            if "binary" in dict(df.dtypes).values()
            else writer
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return self._reader().parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        self._writer(df).parquet(path)


class CsvTable(Table):
    """A CSV table whose header names may differ from the schema's column names."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        header: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, StructType.fromDDL(schema))
        self.header = header
        self.options = {"header": True, **options}

    def _load(self, paths: list[str]) -> DataFrame:
        csv_schema = StructType()
        for name, field in zip(self.header, self.schema):
            csv_schema.add(name, field.dataType)
        reader = self.spark.read.options(recursiveFileLookup=True, **self.options)
        return reader.csv(paths, csv_schema, mode="FAILFAST").toDF(*self.schema.names)

    def _save(self, df: DataFrame, path: str) -> None:
        self._writer(df.select(self.schema.names).toDF(*self.header)).options(
            **self.options
        ).csv(path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the incoming rows.

    Without a declared schema, the schemas of all commits are merged, excluding the per-write ``outcome`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Atomically upsert ``df`` and return its rows as stored. Keys must be unique and non-null.

        Rows where ``is_deleted`` is true are tombstones that delete their key.
        """
        self.compact(order=self.keys[-1])
        return self._commit(df, "part", label)

    def _all_columns(self, paths: list[str]) -> DataFrame:
        if self.schema:
            return self._load(paths[:1])
        sample_files = [
            file
            for path in paths
            for file in glob_paths(self.spark, f"{path}/part-00000-*")
        ]
        return self.spark.read.parquet(*sample_files, mergeSchema=True).drop("outcome")

    def _combine(self, commits: list[Commit]) -> DataFrame:
        base_path, *upsert_paths = (commit.path for commit in commits)
        schema = (
            self._all_columns([base_path, *upsert_paths])
            .withColumn(DELETED_COLUMN, F.lit(False))
            .schema
        )
        df = self.spark.read.schema(schema).parquet(base_path)
        if upsert_paths:
            latest_df = changes_df = self.spark.read.schema(schema).parquet(
                *upsert_paths
            )
            single_commit_df = df.limit(0)
            if len(upsert_paths) > 1:
                changes_df = changes_df.withColumn(
                    "commit_file", F.col("_metadata.file_path")
                )
                if schema[date_col := self.keys[-1]].dataType == DateType():
                    # Most commits add new dates. Dates found in only one commit skip the deduplication shuffle.
                    all_rows_df = self.spark.read.schema(schema).parquet(
                        base_path, *upsert_paths
                    )
                    single_commit_dates = _get_single_commit_dates(
                        all_rows_df, date_col
                    )
                    single_commit_df = all_rows_df.join(
                        single_commit_dates, date_col, "left_semi"
                    )
                    df, changes_df = (
                        part.join(single_commit_dates, date_col, "left_anti")
                        for part in (df, changes_df)
                    )
                agg_exprs = (
                    F.max_by(name, "commit_no").alias(name)
                    for name in schema.names
                    if name not in self.keys
                )
                latest_df = (
                    changes_df.withColumn("commit_no", _commit_number())
                    .groupBy(self.keys)
                    .agg(*agg_exprs)
                )
            df = (
                df.join(changes_df, self.keys, "left_anti")
                .unionByName(latest_df)
                .unionByName(single_commit_df)
            )
        return (
            df.select(schema.names)
            .filter(~F.col(DELETED_COLUMN).eqNullSafe(True))
            .drop(DELETED_COLUMN)
        )


def _commit_number() -> Column:
    return F.substring_index(F.substring_index("commit_file", "/", -2), "_", 1).cast(
        "int"
    )


def _get_single_commit_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Return the dates that appear in exactly one commit. Dates have low cardinality, so the result is broadcast."""
    files_df = df.select(
        date_col, F.col("_metadata.file_path").alias("commit_file")
    ).distinct()
    dates_df = files_df.groupBy(date_col).agg(
        (F.min(_commit_number()) == F.max(_commit_number())).alias("is_lone")
    )
    return F.broadcast(dates_df.filter("is_lone").select(date_col))


class PartitionedTable(Table):
    """A table partitioned by a single column, such as the run date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.column = partition_col

    def replace_partitions(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return its rows as stored."""
        # Unlike repartitioning, rebalancing splits a partition that is too large for one task.
        return self._commit(df.hint("rebalance", self.column), "part", label)

    def replace_partition(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite a single partition. Like ``replace_partitions``, but without the shuffle."""
        return self._commit(df, "part", label)

    def exists(self) -> bool:
        return bool(self._newest_folders(self._live_commits()))

    def _newest_folders(self, commits: list[Commit]) -> list[str]:
        """Return each partition's directory from the latest commit that contains it."""
        paths = (
            path
            for commit in commits
            for path in glob_paths(self.spark, f"{commit.path}/part_value=*")
        )
        return list({path.rpartition("/")[2]: path for path in paths}.values())

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return self._load(self._newest_folders(commits) or [commits[-1].path])

    def _load(self, paths: list[str]) -> DataFrame:
        return self._reader().option("recursiveFileLookup", True).parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Partition by a copy so the column stays in the data files and multiple commits can be read in one scan.
        return (
            super()
            ._writer(df.withColumn("part_value", F.col(self.column)))
            .partitionBy("part_value")
        )


class PartitionedCsvTable(CsvTable, PartitionedTable):
    """A CSV table partitioned by ``partition_col``, which must be the column's name in the header."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        schema: str,
        header: Sequence[str],
        **options,
    ):
        PartitionedTable.__init__(
            self, spark, path, partition_col, StructType.fromDDL(schema)
        )
        self.header = header
        self.options = {"header": True, **options}
