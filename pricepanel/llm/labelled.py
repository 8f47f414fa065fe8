"""Training data preparation for the document classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.columns import utf8

ROWS_PER_TRAINING_TASK = 10_000


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return (doc_id, label, text) for at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    Rows with a null id or a label other than 0 or 1 are dropped. Rows are deduplicated by id, taking the maximum
    label and text, so duplicates carry no extra weight.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", utf8("text").cast("string").alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def class_balance(sample: DataFrame) -> tuple[int, float | None]:
    """Return the row count and the fraction of positive labels."""
    return tuple(sample.agg(F.count("*"), F.avg("label")).first())


def repartition_for_training(features: DataFrame, num_rows: int) -> DataFrame:
    """Coalesce the small training set, since each fit iteration runs a job, and sort partitions for reproducibility."""
    return features.coalesce(
        1 + num_rows // ROWS_PER_TRAINING_TASK
    ).sortWithinPartitions("doc_id")
