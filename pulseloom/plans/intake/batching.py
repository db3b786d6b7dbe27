"""Simulation of the ingest nodes' batch flush policy for a given load."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, size, when

from pulseloom.config import FLUSH_INTERVAL, FLUSH_RECORDS
from pulseloom.functions.times import shift_timestamp
from pulseloom.operators.packing import pack_by_age_or_size
from pulseloom.operators.posts import valid_posts
from pulseloom.sources.tables import read_table


def flush_batches(
    posts: DataFrame,
    max_records: int = FLUSH_RECORDS,
    max_age: timedelta = FLUSH_INTERVAL,
) -> DataFrame:
    """Pack each node's valid posts, in arrival order, into batches that flush by size or age."""
    arrivals = valid_posts(posts).select("ingest_node", "received_at", "post_id")
    batches = pack_by_age_or_size(
        arrivals,
        ["ingest_node"],
        max_age,
        max_records,
        time="received_at",
        tiebreak="post_id",
    )
    first_post = col("members")[0]
    last_post = element_at("members", -1)
    batch_size = size("members")
    is_full = batch_size == max_records
    deadline = shift_timestamp(first_post["received_at"], max_age)
    return batches.select(
        "ingest_node",
        col("group_no").alias("batch_no"),
        first_post["received_at"].alias("opened_at"),
        when(is_full, last_post["received_at"]).otherwise(deadline).alias("flushed_at"),
        first_post["post_id"].alias("first_post_id"),
        last_post["post_id"].alias("last_post_id"),
        batch_size.alias("record_count"),
        when(is_full, "size").otherwise("age").alias("flush_reason"),
    )


def micro_batch_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batches each node flushes at 20 records or 10 seconds, whichever comes first."""
    return flush_batches(read_table(spark, data_dir, "device_posts"))
