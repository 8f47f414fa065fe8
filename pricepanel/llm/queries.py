"""Jobs that run each corpus operator on a full table with production settings. Each takes (spark, data_dir).

The jobs report digests and counts instead of texts, so that two runs over a corpus are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontamination import find_contamination
from pricepanel.llm.exact_dedup import ExactDeduplicator
from pricepanel.llm.html_text import extract_main_text
from pricepanel.llm.neighbour_graph import build_index
from pricepanel.llm.neighbours import search
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.quality import fit_quality
from pricepanel.llm.simhash import simhash_groups
from pricepanel.llm.substring_dedup import remove_repeated_windows
from pricepanel.llm.suffix_dedup import remove_repeated_bytes
from pricepanel.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
# Prose averages five to seven bytes per word, so a passage of over 50 words has at least this many bytes.
PASSAGE_BYTES = 250
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 50-word windows that occur in an earlier document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=50, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(model.score(docs), is_holdout, TOXICITY_THRESHOLD)


def suffix_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing every 400-byte substring that is repeated in the corpus.

    Most repeated passages of 50 to 70 words are too short to be removed. ``n_repeated`` includes their bytes as well.
    """
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_bytes(
        docs, threshold=400, as_bytes=True, count_from=PASSAGE_BYTES
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "n_repeated"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows that match benchmark items, and flag contaminated documents."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group, linking pairs within Hamming distance 3."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    scored = with_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return _select_predictions(scored, _is_quality_holdout(), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring ASCII case."""
    groups = (
        ExactDeduplicator(spark, f"{data_dir}/documents.parquet").catch_up().groups()
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return fit_quality(docs, labels.filter(~_is_quality_holdout())).score(docs)


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the packed chunks of ``docs`` with token id checksums. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    layout_columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    ]
    return chunks.select(*layout_columns, *["token_ids"] * with_ids)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
