"""Exact deduplication of an append-only Parquet corpus using stateful streaming.

Keyed state is stored in RocksDB with no watermark, so it is never evicted. For each digest it stores the id and
*locator* (file and row number) of the first document seen, which never change, plus the document count and the
document to keep, which are updated each batch. Text is not stored in state. A later document with a known digest
is a *duplicate candidate*: the first document is fetched by its locator and the two are compared byte for byte.

The state belongs to a streaming aggregation, so duplicates are partially aggregated within each task before they
reach it. This handles skew even when a single text makes up most of the corpus.
"""

import functools
import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricepanel.llm.columns import make_batched_udf, join_aggregate, utf8
from pricepanel.llm.scratch import ScratchStore
from pricepanel.session import new_scratch_path
from pricepanel.sources.tables import Table

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint changelogs instead of whole files, and share one cache across all state stores on an executor.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # With fallocate, each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the row count would add an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each bitmask selects from 64 consecutive rows. Above this many masks, use a shuffle join instead of broadcasting.
MAX_BROADCAST_MASKS = 500_000

MEMBER_SCHEMA = "struct<doc_id: long, file: string, row: long>"
LEDGER_SCHEMA = f"digest binary, member {MEMBER_SCHEMA}, group_size long, keeper {MEMBER_SCHEMA}, other_text binary"


def _sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


class ExactDeduplicator:
    """Groups exact duplicate texts in ``source``, a Parquet file or an append-only directory.

    Texts are compared as bytes after ASCII lowercasing. In each group, the row with the largest ``doc_id`` is
    kept. The checkpoint and a ledger of every batch are stored in ``folder``, which defaults to a new shared
    scratch directory; a new instance with the same folder resumes from the checkpoint. Groups are exact for any
    ``digest`` function, but texts with hash collisions are copied to the ledger.

    Null text is treated as empty, and texts are never truncated. Identical rows are counted individually, and
    exactly one row per group is kept. Null ids sort lowest. Other columns are ignored, and empty input produces
    no groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        digest: Callable[[bytes], bytes] = _sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._schema = spark.read.parquet(
            _escape_glob(self._source), recursiveFileLookup=True
        ).schema
        self._digest = digest
        self.folder = folder or new_scratch_path(spark)
        self._ledger = Table(spark, f"{self.folder}/ledger", LEDGER_SCHEMA)

    def writer(self, **options) -> DataStreamWriter:
        """Return the stream writer, which supports any trigger. ``options`` are passed to Spark's file source."""
        digest_udf = make_batched_udf(
            functools.partial(_normalized_digest, digest=self._digest), "binary"
        )
        # Use a separate session so the state store config does not affect other streams.
        session = self._spark.newSession()
        for name, value in (STATE_STORE_CONFIG | self._spark.conf.getAll).items():
            if session.conf.isModifiable(name) or name in STATE_STORE_CONFIG:
                session.conf.set(name, value)
        # The file source only accepts a single file when it is given as a glob pattern.
        parent, slash, name = _escape_glob(self._source).rpartition("/")
        reader = session.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **options
        )
        stream_df = reader.parquet(f"{parent}{slash}{{{name}}}")
        digests = stream_df.select(
            _member_struct(stream_df), digest_udf(utf8("text")).alias("digest")
        )
        # A retried batch reuses the timestamp of its first attempt.
        keyed = digests.select(
            "*", "member.file", F.current_timestamp().alias("batch_time")
        )
        # Also group by file so the sink knows which files each batch read.
        state = keyed.groupingSets([["digest"], ["file"]], "digest", "file").agg(
            F.min(F.struct("batch_time", "member"))["member"].alias("member"),
            F.count("*").alias("group_size"),
            F.max("member").alias("keeper"),
        )
        writer = state.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self._record_batch)

    def catch_up(self, batches: int = 3) -> Self:
        """Process all files added since the last call in at most ``batches`` micro-batches, then stop.

        Each batch rereads the earlier files that have a matching digest, so prefer few batches for a backlog.
        """
        if batches < 1:
            raise ValueError("batches must be positive")
        reader = self._spark.read.schema(self._schema)
        num_files = len(
            reader.parquet(
                _escape_glob(self._source), recursiveFileLookup=True
            ).inputFiles()
        )
        writer = self.writer(
            maxFilesPerTrigger=max(math.ceil(num_files / batches), 1),
            maxFileAge="36500d",
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Return one row per document processed so far, with its duplicate group.

        The columns are ``doc_id``, ``keep_id`` (id of the kept row), ``group_size``, ``kept``, ``digest``,
        ``first_id`` (id of the first row with that digest, stable as files are added), ``file`` and ``row``.
        """
        ledger = self._ledger.read()
        is_candidate = F.col("group_size").isNull()
        candidates = ledger.filter(is_candidate).select(
            "digest", "member", "other_text"
        )
        duplicate_groups = _get_latest_entries(
            ledger.filter(F.col("group_size") > 1)
        ).drop("member")
        members = join_aggregate(candidates, duplicate_groups, "digest").unionByName(
            _get_latest_entries(ledger.filter(~is_candidate)), allowMissingColumns=True
        )
        collisions = candidates.filter(F.col("other_text").isNotNull())
        if not collisions.isEmpty():
            members = _resolve_hash_collisions(
                members, collisions.select("digest").distinct()
            )
        is_kept = (F.col("member") == F.col("keeper")).alias("kept")
        keep_id = F.col("keeper.doc_id").alias("keep_id")
        return members.select(
            "member.doc_id",
            keep_id,
            "group_size",
            is_kept,
            "digest",
            "first_id",
            "member.file",
            "member.row",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        locators = ScratchStore(self._spark).store(
            self.groups().filter("kept").select("file", "row")
        )
        return self._fetch(_collect_file_paths(locators), locators, "left_semi").select(
            "document.*"
        )

    def _record_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Verify duplicate candidates, then append them and the state updates to the ledger in one idempotent write."""
        scratch = ScratchStore(self._spark)
        updates = scratch.store(updates)
        entries = updates.filter(F.col("digest").isNotNull()).drop("file")
        first_seen = entries.select("member.*")
        originals = entries.filter(F.col("group_size") > 1).select("member.*")

        if files := _collect_file_paths(originals):
            candidates = self._contents(
                self._fetch(_collect_file_paths(updates), first_seen, "left_anti")
            )
            original_texts = self._contents(
                self._fetch(files, originals, "left_semi")
            ).selectExpr("digest", "text AS original")
            colliding_text = F.when(
                F.col("text") != F.col("original"), F.col("text")
            ).alias("other_text")
            verified = candidates.join(
                original_texts.hint("merge"), "digest", "left"
            ).select("digest", colliding_text, "members")
            exploded = verified.select(
                "digest", "other_text", F.explode("members").alias("member")
            )
            entries = entries.unionByName(exploded, allowMissingColumns=True)
        self._ledger.append(entries, f"batch-{batch_id}")
        scratch.release(updates)

    def _contents(self, df: DataFrame) -> DataFrame:
        """Return (digest, text, members) for fetched rows, merging duplicates per Arrow batch to reduce shuffle."""
        preaggregate = functools.partial(_preaggregate_duplicates, digest=self._digest)
        texts = df.select("member", utf8("document.text").alias("text"))
        return texts.mapInArrow(
            preaggregate, f"digest binary, text binary, members array<{MEMBER_SCHEMA}>"
        )

    def _fetch(self, files: Iterable[str], locators: DataFrame, how: str) -> DataFrame:
        """Read ``files`` as (member, document) rows, filtered by a semi or anti join against ``locators``."""
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*(_escape_glob(unquote(file)) for file in files))
        df = df.select(_member_struct(df), F.struct("*").alias("document"))
        masks = locators.groupBy("file", F.expr("row div 64").alias("block")).agg(
            F.expr("bit_or(shiftleft(1L, int(row % 64)))").alias("mask")
        )
        masks = masks.hint(
            "broadcast" if masks.count() <= MAX_BROADCAST_MASKS else "shuffle_hash"
        )
        join_condition = F.expr(
            "member.file = file AND member.row div 64 = block AND getbit(mask, int(member.row % 64)) = 1"
        )
        return df.join(masks, join_condition, how)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with an ``ExactDeduplicator``. The input is first written to shared scratch storage."""
    source = new_scratch_path(docs.sparkSession)
    docs.write.parquet(source)
    return ExactDeduplicator(docs.sparkSession, source).catch_up().kept_documents()


def _normalized_digest(data: bytes, digest: Callable[[bytes], bytes]) -> bytes:
    return digest(data.lower())


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch], digest: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_text = defaultdict(list)
        for index, data in enumerate(batch["text"].to_pylist()):
            indices_by_text[data.lower()].append(index)
        offsets = np.cumsum([0, *map(len, indices_by_text.values())], dtype=np.int32)
        members = pa.ListArray.from_arrays(
            offsets,
            batch["member"].take(np.concatenate(list(indices_by_text.values()))),
        )
        yield pa.record_batch(
            {
                "digest": list(map(digest, indices_by_text)),
                "text": list(indices_by_text),
                "members": members,
            }
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _member_struct(df: DataFrame) -> Column:
    """Build a struct of the row's id and locator. The row with the largest struct in each group is kept."""
    metadata = df.metadataColumn("_metadata")
    locator = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), *locator).alias(
        "member"
    )


def _collect_file_paths(df: DataFrame) -> list[str]:
    """Collect distinct file paths to the driver. The result is no larger than Spark's own source file listing."""
    return [file for (file,) in df.select("file").dropna().distinct().collect()]


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest ledger entry per digest. Groups only grow, so it has the largest ``group_size``."""
    latest = entries.groupBy("digest").agg(
        F.max(F.struct("group_size", "keeper", "member")).alias("entry")
    )
    return latest.select(
        "digest", "entry.*", F.col("entry.member.doc_id").alias("first_id")
    )


def _resolve_hash_collisions(
    members: DataFrame, colliding_digests: DataFrame
) -> DataFrame:
    """Recompute ``group_size`` and ``keeper`` per distinct text for digests with hash collisions."""
    collisions = join_aggregate(
        members, colliding_digests, "digest", "left_semi"
    ).withColumn("text", F.struct("digest", "other_text"))
    text_groups = collisions.groupBy("text").agg(
        F.count("*").alias("group_size"), F.max("member").alias("keeper")
    )
    resolved = join_aggregate(
        collisions.drop("group_size", "keeper"), text_groups, "text"
    ).drop("text")
    return join_aggregate(
        members, colliding_digests, "digest", "left_anti"
    ).unionByName(resolved)
