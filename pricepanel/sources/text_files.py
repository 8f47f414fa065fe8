"""Read text files of any size as numbered lines joined with their file's header.

Spark divides a large file into input splits, and a task cannot know how many lines precede its split. Lines are
therefore materialized once with their position in the split. A running total of line counts is then computed per
file, using one row per split rather than per line, and joined back along with the header.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.session import new_scratch_path, get_compute_partition_count
from pricepanel.sources.paths import qualify_path
from pricepanel.sources.tables import Table

SPLIT_KEY = ["path", "split_start"]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BOM_SIZE_BYTES = len(BYTE_ORDER_MARK.encode())


@dataclass(frozen=True)
class TextFiles:
    """Materialized lines of files with LF or CRLF line endings. ``file_id`` derives a file's ID from its ``path``."""

    stored: DataFrame
    file_id: Column
    line_no_type: str

    def lines(self, header_exprs: Mapping[str, Column]) -> DataFrame:
        """Return ``file_id``, 1-based ``line_no`` and ``line``, plus columns derived from the file's ``header``."""
        splits_df = (
            self._splits()
            .withColumns({"file_id": self.file_id, **header_exprs})
            .drop("header")
        )
        # Skew is bounded because each join key covers only one split's lines.
        numbered_df = self.stored.join(splits_df, SPLIT_KEY).withColumn(
            "line_no", F.col("row_no") + F.col("shift")
        )
        line = _strip_line_ending(F.col("text"), F.col("line_no")).alias("line")
        return numbered_df.select(
            "file_id", F.col("line_no").cast(self.line_no_type), line, *header_exprs
        )

    def _splits(self) -> DataFrame:
        """Return one row of metadata per split.

        ``shift`` is the offset from row number to line number, ``header`` is the file's first line, and
        ``cut_off`` is the number of the file's last line if it has no trailing newline.
        """
        split_stats_df = self.stored.groupBy(*SPLIT_KEY, "file_size").agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("lines"),
            F.sum(F.col("bytes") + 1).alias("bytes"),
        )
        headers_df = self.stored.filter("split_start = 0").join(
            split_stats_df, [*SPLIT_KEY, "row_no"], "left_semi"
        )
        running_window = Window.partitionBy("path").orderBy("split_start")
        file_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # The reader strips the BOM and trailing newline, so infer their presence from the file size.
        size_diff = F.sum("bytes").over(file_window) - F.col("file_size")
        splits_df = split_stats_df.join(
            headers_df.select(*SPLIT_KEY, "text"), SPLIT_KEY, "left"
        ).select(
            *SPLIT_KEY,
            (
                F.sum("lines").over(running_window)
                - F.col("lines")
                + 1
                - F.col("row_no")
            ).alias("shift"),
            F.when(
                size_diff.isin(1, 1 - BOM_SIZE_BYTES), F.sum("lines").over(file_window)
            ).alias("cut_off"),
            F.when(size_diff.isin(-BOM_SIZE_BYTES, 1 - BOM_SIZE_BYTES), BYTE_ORDER_MARK)
            .otherwise("")
            .alias("mark"),
            F.first("text").over(file_window).alias("header"),
        )
        return splits_df.withColumn(
            "header", F.concat("mark", _strip_line_ending(F.col("header"), F.lit(1)))
        ).drop("mark")


def _strip_line_ending(text: Column, line_no: Column) -> Column:
    """Strip a trailing carriage return only if it was part of a CRLF line ending."""
    has_crlf = text.endswith("\r") & ~line_no.eqNullSafe(F.col("cut_off"))
    return F.when(has_crlf, F.left(text, F.length(text) - 1)).otherwise(text)


def read_files(
    spark: SparkSession,
    path: str,
    file_id: Column | None = None,
    line_no_type: str = "bigint",
) -> TextFiles:
    """Read a file, or all files under a directory, splitting large files across tasks."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "_metadata.file_size",
        F.monotonically_increasing_id().alias("row_no"),
        F.octet_length("value").alias("bytes"),
        F.col("value").alias("text"),
    )
    stored_df = Table(spark, new_scratch_path(spark)).replace(lines_df)
    return TextFiles(
        stored_df, F.col("path") if file_id is None else file_id, line_no_type
    )


def _create_arrow_dir(uri: str) -> tuple[fs.FileSystem, str]:
    """Create a directory with PyArrow, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    file_system, path = fs.FileSystem.from_uri(
        re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", uri))
    )
    file_system.create_dir(path)
    return file_system, path


def extract_files(archive_df: DataFrame, out_dir: str) -> TextFiles:
    """Extract archived files (``file_id``, ``file_text``) to a new directory and read them back.

    Tasks write ``<file_id>.csv`` directly because Spark's writers cannot set file names and would rename
    each file serially on commit. Task retries are idempotent: they write the same bytes to the same path.
    """
    spark = archive_df.sparkSession
    out_dir = qualify_path(spark, out_dir)

    def write_files(batches):
        for batch in batches:
            shards = {
                shard: _create_arrow_dir(f"{out_dir}/{shard}")
                for shard in batch["shard"].unique().to_pylist()
            }
            for shard, file_id, text in zip(*batch.columns):
                file_system, path = shards[shard.as_py()]
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(text.as_buffer())
                file_system.move(temp_path, f"{path}/{file_id}.csv")
            yield batch.select(["file_id"])

    _create_arrow_dir(out_dir)
    num_partitions = get_compute_partition_count(spark)
    shard = F.pmod(F.hash("file_id"), num_partitions).alias("shard")
    files_df = (
        archive_df.filter(F.col("file_text") != "")
        .repartition(num_partitions, "file_id")
        .select(shard, "file_id", "file_text")
    )
    files_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return read_files(
        spark,
        out_dir,
        F.regexp_extract("path", r"(-?[0-9]+)\.csv$", 1).cast("bigint"),
        "int",
    )
