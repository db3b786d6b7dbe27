"""Throttling of a time series to a minimum interval between retained points.

The first point is retained, then the first one at least an interval later, and so on. Each choice
depends on the previous ones, but pointer jumping avoids a sequential scan: every point links to its
successor and each iteration doubles the links' span, so a chain of n points takes log n iterations.
Points remain rows throughout and are never collected into an array, even for a hot key.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    nullif,
    timestamp_micros,
    when,
)

from pulseloom.functions.times import to_micros
from pulseloom.operators.slices import assign_time_slices
from pulseloom.storage import materialize


def throttle_points(
    points: DataFrame, keys: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Return the keys and `event_time` of retained points. Input must be unique on these columns."""
    links = _build_links(points, keys, min_interval)
    retained_dfs = []
    while True:
        observation = Observation()
        active_link_count = count_if(
            col("is_reached") & col("next_us").isNotNull()
        ).alias("chains")
        links = materialize(links.observe(observation, active_link_count), "chains")
        retained_dfs.append(links.filter(col("is_reached") & col("next_us").isNull()))
        if not observation.get["chains"]:
            retained = reduce(lambda acc, df: acc.union(df), retained_dfs)
            return retained.select(
                *keys, timestamp_micros("time_us").alias("event_time")
            )
        links = _double_links(links.filter(col("next_us").isNotNull()), keys)


def _build_links(
    points: DataFrame, keys: Sequence[str], min_interval: timedelta
) -> DataFrame:
    """Link each point to the first one at least `min_interval` later, unless that starts a new chain.

    A point after a gap of at least `min_interval` is always retained, so it is initially marked
    `is_reached`. Any other successor is less than two intervals ahead.
    """
    latest_first = Window.partitionBy(*keys, "slice").orderBy(desc("time_us"))
    gap_us = col("time_us") - lead("time_us").over(latest_first)
    successor_window = latest_first.rangeBetween(
        Window.unboundedPreceding, -to_micros(min_interval)
    )
    successor = F.min("time_us").over(successor_window)
    next_chain_start = F.min(when(col("is_reached"), col("time_us"))).over(
        successor_window
    )
    return (
        assign_time_slices(
            points, behind=min_interval, ahead=2 * min_interval, width=4 * min_interval
        )
        .withColumn(
            "is_reached", coalesce(gap_us >= to_micros(min_interval), lit(True))
        )
        .withColumns({"successor": successor, "next_chain": next_chain_start})
        .withColumn("next_us", nullif("successor", "next_chain"))
        .filter("is_own")
        .select(*keys, "time_us", "next_us", "is_reached")
    )


def _double_links(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping step: propagate `is_reached` along each link and double its span."""
    next_links = links.select(*keys, "time_us", "next_us").toDF(
        *keys, "next_us", "end_us"
    )
    two_hop_links = links.join(next_links, [*keys, "next_us"], "left")
    reached_targets = links.filter("is_reached").select(
        *keys, "next_us", lit(None), "is_reached"
    )
    return (
        two_hop_links.select(*keys, "time_us", "end_us", "is_reached")
        .union(reached_targets)
        .groupBy(*keys, "time_us")
        .agg(
            F.max("end_us").alias("next_us"), bool_or("is_reached").alias("is_reached")
        )
    )
