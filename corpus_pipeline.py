"""Pipeline from raw documents to packed training sequences: filter, deduplicate twice, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, text is never truncated, and empty input gives
empty output. Each stage documents how it handles null ids and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontamination import find_contamination
from pricepanel.llm.queries import (
    QUALITY_THRESHOLD,
    PASSAGE_BYTES,
    packing_layout,
    read_table,
    with_quality,
)
from pricepanel.llm.scratch import ScratchStore
from pricepanel.llm.simhash import drop_near_duplicates
from pricepanel.llm.suffix_dedup import remove_repeated_bytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a rule ensemble fitted to the labels. Each row is scored on its text only."""
    scored_df = with_quality(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each SimHash near-duplicate cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of duplicate passages of about 50 words or more, and drop documents left blank.

    ``n_chars`` is recomputed for modified text. Duplicate rows count as duplicate text; rows with a null id are
    left unchanged.
    """
    wrapped_df = _wrap_rows_in_struct(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_bytes(wrapped_df, PASSAGE_BYTES)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.when(F.col("had_text"), F.col("text")))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Rows are evaluated independently."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, pack into sequences that mix the sources evenly, and return the segments with their ids."""
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared scratch storage for the next stage."""
    scratch = ScratchStore(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select the operators' inputs, and nest the original row in a struct so their outputs cannot overwrite it."""
    return docs.select(
        "doc_id",
        "text",
        F.col("text").isNotNull().alias("had_text"),
        F.struct("*").alias("row"),
    )
