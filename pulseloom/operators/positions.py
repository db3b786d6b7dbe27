"""Distributed row numbering that avoids a single-task sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from pulseloom.operators.evaluation import cached
from pulseloom.storage import materialize


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` within its key, sorted by `order`, which must have no ties.

    Rows are range-partitioned by key and order, which splits a hot key evenly regardless of how
    its rows are distributed. Each partition is numbered independently and offset by the key's row
    count in preceding partitions. The keys must not be null.
    """
    # Range partitioning reads its input twice and samples different boundaries if recomputed.
    with cached(df):
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        id_cols = {
            "part": spark_partition_id(),
            "serial": monotonically_increasing_id(),
        }
        numbered_df = materialize(sorted_df.withColumns(id_cols), "positions")

    cumulative_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("part"))
    offsets = (
        numbered_df.groupBy(*keys, "part")
        .agg(count("*").alias("rows"), F.max("serial").alias("last_serial"))
        .select(
            *keys, "part", (cumulative_count - 1 - col("last_serial")).alias("shift")
        )
    )
    position = (col("serial") + col("shift")).alias("position")
    return numbered_df.join(offsets, [*keys, "part"]).select(*df.columns, position)
