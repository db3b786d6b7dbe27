"""Gap-based sessionization: a new session starts when the gap between points exceeds a limit.

Points in the same *cell*, a time bucket as wide as the maximum gap, always share a session.
Grouping by cell therefore pre-aggregates points into *spans* without a sort. A key has at most
one span per cell, so the remaining sort is bounded by the time range, not the key's row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from pulseloom.functions.times import to_micros, micros_between, period_index


def with_time_cell(
    df: DataFrame, max_gap: timedelta, time: str = "event_time"
) -> DataFrame:
    """Add `cell`, the index of each point's time bucket of width `max_gap`."""
    return df.withColumn("cell", period_index(time, max_gap))


def aggregate_cell_spans(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column] = (),
    time: str = "event_time",
) -> DataFrame:
    """Aggregate points by key and cell into spans with `span_start`, `span_end` and `aggs`."""
    return (
        df.groupBy(*keys, "cell")
        .agg(F.min(time).alias("span_start"), F.max(time).alias("span_end"), *aggs)
        .drop("cell")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge spans that overlap or are at most `max_gap` apart into sessions.

    Sessions are spans themselves, so stored sessions can be merged with new spans. `aggs` may
    reference `opens_session` and `gap_us`, the time since the latest end of any preceding span.
    """
    window = Window.partitionBy(*keys).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap_us", micros_between(prev_max_end, "span_start"))
        .withColumn(
            "opens_session", coalesce(col("gap_us") > to_micros(max_gap), lit(True))
        )
        .withColumn("session_no", count_if("opens_session").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *aggs
        )
        .drop("session_no")
    )
