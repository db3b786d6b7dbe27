"""Label utilities for classifiers: holdout folds and size-limited training sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    shiftrightunsigned,
    xxhash64,
)

from pulseloom.llm.corpus import store

MAX_EXAMPLES = 250_000


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read `doc_id` and `column` (aliased to `label`) from the `labels` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col(column).alias("label"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of `doc_id` as a string. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def join_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for labeled documents.

    Null IDs and labels are dropped, and multiple labels for an ID are averaged. At most
    `max_examples` IDs are kept, sampled by hash. This limit allows the labels to be broadcast,
    which avoids shuffling the texts.
    """
    doc_labels = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    doc_labels = store(
        doc_labels.agg(avg(col("label").cast("double")).alias("label")), "labels"
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # Pre-filter so the task that selects the lowest sample keys does not receive every label.
    candidates = doc_labels.filter(sample_key * doc_labels.count() < 2 * max_examples)
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(
        broadcast(store(sampled, "examples")), "doc_id"
    )
