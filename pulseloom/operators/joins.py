"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` of any size that has been aggregated to one row per join key.

    Adaptive query execution broadcasts the lookup if it is small. Otherwise it splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle. The join would
    reuse the aggregate's existing partitioning, so the lookup is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)
