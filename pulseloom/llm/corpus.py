"""Document loading, column expressions and transformations shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pulseloom.session import overridden
from pulseloom.storage import materialize, temporary_folder, write_table

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Without this setting, shuffle files remain on disk until the garbage collector runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `store`, but for large intermediate results needed only inside a `with` block."""
    with temporary_folder(df.sparkSession, label) as temp_dir:
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            materialized_df = write_table(df, f"{temp_dir.path}/rows")
        yield materialized_df


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input that grows with the corpus is never broadcast."""
    return df.hint("merge")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build the `key` for joining results back to documents, even with null or duplicate ids.

    Null struct fields compare as equal, so an ordinary equi-join on this key is null-safe.
    """
    content_hash = xxhash64(text_or_empty(), *extra_cols).alias("content")
    return struct(col("doc_id").cast("long").alias("doc_id"), content_hash).alias("key")


def distinct_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by `document_key(*extra_cols)`, keeping one row as the `document` struct."""
    tiebreaker = col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    keyed_df = docs.select(document_key(*extra_cols), struct("*").alias("document"))
    # Spark also applies this window group limit before the shuffle, so duplicates cause no skew.
    return keyed_df.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row of `docs` per row of `keys_df`, joined on `document_key(*extra_cols)`."""
    matched_df = distinct_documents(docs, *extra_cols).join(
        no_broadcast(keys_df.select("key")), "key"
    )
    return matched_df.select("document.*")


def split_by_id_range(
    docs: DataFrame, n_batches: int, descending: bool = False
) -> list[DataFrame]:
    """Split `docs` into up to `n_batches` similarly sized `doc_id` ranges, with null ids last."""
    doc_id = col("doc_id")
    probabilities = [i / n_batches for i in range(n_batches)]
    quantiles = docs.agg(percentile_approx(doc_id, probabilities)).first()[0] or []
    batches, remaining_df = [], docs
    for boundary in sorted(set(quantiles[1:]), reverse=descending):
        in_batch = doc_id > boundary if descending else doc_id <= boundary
        batches.append(remaining_df.filter(in_batch))
        remaining_df = remaining_df.filter(~in_batch | doc_id.isNull())
    return [*batches, remaining_df]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element."""
    return transform(array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"\s"), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    # The branches are equivalent for ASCII text, but `lower` is many times faster.
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )
