"""Overlapping time slices for running window functions over skewed keys.

A window partitioned by patient alone would sort a high-volume patient's entire history in one
task. Instead, the timeline is split into slices, and points near a boundary are replicated to the
adjacent slice, so each (key, slice) has its neighbouring rows and can be processed independently.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence, unix_micros

from pulseloom.functions.times import period_index, shift_timestamp

SLICE_WIDTH = timedelta(minutes=30)


def assign_time_slices(
    df: DataFrame,
    *,
    behind: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
    width: timedelta = SLICE_WIDTH,
    time: str = "event_time",
) -> DataFrame:
    """Assign points to time slices with at least `behind` of lookback and `ahead` of lookahead.

    Adds `slice`, `time_us` (epoch microseconds, for range frames) and `is_own`, which is false
    for replicated rows. Evaluate window functions over `slice_window`, then filter on `is_own`.
    """
    first = period_index(shift_timestamp(time, -ahead), width)
    last = period_index(shift_timestamp(time, behind), width)
    slice_index = explode(sequence(first, last)) if behind or ahead else first
    return df.withColumn("slice", slice_index).withColumns(
        {
            "time_us": unix_micros(time),
            "is_own": col("slice") == period_index(time, width),
        }
    )


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and slice, ordered by time."""
    return Window.partitionBy(*keys, "slice").orderBy("time_us")
