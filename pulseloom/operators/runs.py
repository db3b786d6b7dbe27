"""Detect runs of consecutive points with the same value (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from pulseloom.functions.times import to_micros, micros_between
from pulseloom.operators.spreading import repartition_by_size


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    max_gap: timedelta | None = None,
    min_points: int = 1,
    time: str = "event_time",
) -> DataFrame:
    """Return one row per key and maximal run of consecutive points with equal `value_col`.

    Partial runs are first computed within each time slice. Only the first and last run of a slice
    can cross its boundary, so only those two are merged per key. All others are already complete
    and stay partitioned by slice.

    Args:
        df: One row per key and time, with a `slice` column that is non-decreasing over time.
        max_gap: Maximum time between consecutive points of a run, or None for no limit.
        min_points: Minimum run length. Shorter runs are dropped.

    Returns:
        The keys, `value_col`, `run_start`, `run_end`, `point_count`, and `next_start` (the time of
        the key's next point, or null if there is none).
    """

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        is_same_run = lag(value_col).over(window) == col(value_col)
        if max_gap is not None:
            is_same_run &= micros_between(
                lag(end_col).over(window), start_col
            ) <= to_micros(max_gap)
        return coalesce(is_same_run, lit(False))

    def count_run_starts(window: WindowSpec) -> Column:
        return count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))

    slice_window = Window.partitionBy(*keys, "slice").orderBy(time)
    partial_runs = (
        repartition_by_size(df, *keys, "slice")
        .withColumns(
            {
                "opens": ~continues_run(slice_window, time, time),
                "next_start": lead(time).over(slice_window),
            }
        )
        .withColumn("piece_no", count_run_starts(slice_window))
        .groupBy(*keys, "slice", "piece_no", value_col)
        .agg(
            F.min(time).alias("run_start"),
            F.max(time).alias("run_end"),
            count("*").alias("point_count"),
            max_by("next_start", time).alias("next_start"),
        )
    )

    is_first = col("piece_no") == 1
    is_boundary = is_first | col("next_start").isNull()
    has_min_points = col("point_count") >= min_points
    merge_window = Window.partitionBy(*keys, "lane").orderBy("run_start")
    return (
        partial_runs.filter(is_boundary | has_min_points)
        .withColumn("lane", when(~is_boundary, col("slice")))
        .withColumns(
            {
                "opens": ~(
                    is_first & continues_run(merge_window, "run_start", "run_end")
                ),
                "next_start": coalesce(
                    "next_start", lead("run_start").over(merge_window)
                ),
            }
        )
        .withColumn("run_no", count_run_starts(merge_window))
        .groupBy(*keys, "lane", "run_no", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("point_count").alias("point_count"),
            max_by("next_start", "run_start").alias("next_start"),
        )
        .filter(has_min_points)
        .drop("lane", "run_no")
    )
