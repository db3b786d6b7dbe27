"""Queries that apply each corpus operator to the full `documents` table in a data directory.

Queries that can be expressed in SQL are followed by a constant with the DuckDB equivalent.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower, sha2, size

from pulseloom.llm.bpe import Tokenizer, Vocabulary
from pulseloom.llm.corpus import read_documents
from pulseloom.llm.exact_dedup import DigestIndex
from pulseloom.llm.labels import in_fold, read_labels
from pulseloom.llm.language_model import train_masked_model
from pulseloom.llm.line_dedup import LineIndex
from pulseloom.llm.mixing import assign_cyclic_weights, plan_mix
from pulseloom.llm.near_dedup import near_duplicate_classes
from pulseloom.llm.passage_dedup import remove_repeated_passages
from pulseloom.llm.quality_classifier import QualityModel, fit_quality_model
from pulseloom.llm.quality_rules import apply_rules
from pulseloom.llm.toxicity import fit_toxicity_model
from pulseloom.storage import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIN_POSITIVE_SCORE = 0.3

# (held-out fold, number of folds) for each classifier.
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from `RANK_FILE` in a local directory (default: `$TOKENIZER_DIR`)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return Tokenizer(spark, Vocabulary.from_file(path))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on labelled documents in `data_dir`, excluding the held-out fold."""
    labels = read_labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality_model(read_documents(spark, data_dir), labels)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def ids_sha256(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    tokenizer = load_tokenizer(spark, tokenizer_dir)
    return tokenizer.decode(tokenizer.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by pseudo-likelihood under a masked language model trained on the corpus."""
    docs = read_documents(spark, data_dir)
    return train_masked_model(docs).score(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in lower-id documents; return line counts and the remaining text's digest."""
    index = LineIndex(spark, create_scratch_folder(spark, "line-index"))
    return index.backfill(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10
              AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the highest id in each as kept."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    groups = index.backfill(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix under `SOURCE_WEIGHTS`."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language in this corpus, and rule results."""
    return apply_rules(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    scored = train_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(_prediction_columns(QUALITY_HOLDOUT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction, holdout flag and matched clause count."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(~in_fold(*TOXICITY_HOLDOUT))
    scored = fit_toxicity_model(docs, labels).score(docs)
    n_clauses = size("clauses").cast("long").alias("n_matched_clauses")
    return scored.select(*_prediction_columns(TOXICITY_HOLDOUT), n_clauses)


def _prediction_columns(holdout: tuple[int, int]) -> list[Column]:
    predicted = (col("score") >= MIN_POSITIVE_SCORE).cast("int").alias("predicted")
    return [col("doc_id"), in_fold(*holdout).alias("held_out"), col("score"), predicted]
