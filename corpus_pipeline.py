"""Training corpus pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns. Null texts are treated as empty,
duplicate rows are removed by exact deduplication, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from pulseloom.llm.corpus import read_documents, store, text_or_empty
from pulseloom.llm.exact_dedup import DigestIndex
from pulseloom.llm.mixing import assign_cyclic_weights, plan_mix
from pulseloom.llm.near_dedup import drop_near_duplicates
from pulseloom.llm.queries import (
    MIN_POSITIVE_SCORE,
    SOURCE_WEIGHTS,
    load_tokenizer,
    train_quality_model,
)
from pulseloom.storage import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in `data_dir`."""
    return train_quality_model(spark, data_dir).accepted(docs, MIN_POSITIVE_SCORE)


def keep_distinct_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return DigestIndex(spark, create_scratch_folder(spark, "digest-index")).deduplicate(
        docs, batch=0
    )


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as `token_ids`; `round_trip` flags whether decoding restores the text."""
    tokenizer = load_tokenizer(spark)
    metadata_cols = ["doc_id", "lang", "source"]
    texts = docs.select(
        *metadata_cols, "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return tokenizer.decode(
        tokenizer.encode(texts, [*metadata_cols, "text_sha256"])
    ).select(
        *metadata_cols,
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("minhash_near_dedup", keep_dissimilar_texts),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output to shared storage."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
