"""Greedy packing of a time series into groups bounded by age and size.

The first point starts a group, later points are added until it reaches its age or size limit,
and the next point starts a new group. Each boundary depends on all earlier groups, but a parallel
prefix scan avoids sequential processing. The series is split into slices, each of which depends on
earlier ones only through its *skip*: the number of its leading points consumed by an earlier group.

1. Pack each slice for every possible skip. This gives its transition table, `moves`, which maps
   the incoming skip to the outgoing skip and the number of groups started.
2. Compose the transitions of adjacent slices into blocks, and those into larger blocks.
   Applying them from the top down resolves each slice's actual skip.
3. Pack each slice again with that skip.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from pulseloom.functions.times import floor_div, to_micros
from pulseloom.operators.positions import with_position
from pulseloom.operators.slices import slice_window
from pulseloom.storage import materialize


def pack_by_age_or_size(
    points: DataFrame,
    keys: Sequence[str],
    max_age: timedelta,
    max_size: int,
    *,
    time: str,
    tiebreak: str,
    sizes_per_slice: int = 8,
    block_size: int = 512,
) -> DataFrame:
    """Pack points into groups that span less than `max_age` and hold at most `max_size` points.

    Points are ordered by `time` and then by `tiebreak`, which must be unique. A slice holds
    `sizes_per_slice` times `max_size` points, even if most points share one key and timestamp.

    Returns:
        The keys, `group_no` (one-based per key) and `members`: the group's points in order, as
        structs of their non-key columns.
    """
    position = col("position")
    slice_size = sizes_per_slice * max_size
    own_slice = floor_div(position, slice_size)
    first_overlapping_slice = floor_div(position - max_size, slice_size)
    sliced_points = (
        with_position(points, keys, [time, tiebreak])
        .withColumn("slice", explode(sequence(first_overlapping_slice, own_slice)))
        .withColumns(
            {"time_us": unix_micros(time), "is_own": col("slice") == own_slice}
        )
        .withColumn("index", (position - col("slice") * slice_size).cast("int"))
    )
    slices = _gather_slices(
        sliced_points, keys, points.drop(*keys).columns, max_age, max_size
    )
    last_slice = slices.agg(zeroifnull(F.max("slice"))).first()[0]
    levels = 0
    while last_slice >= block_size ** (levels + 1):
        levels += 1
    return _build_groups(slices, keys, block_size, levels)


def _gather_slices(
    sliced_points: DataFrame,
    keys: Sequence[str],
    payload_cols: list[str],
    max_age: timedelta,
    max_size: int,
) -> DataFrame:
    """Aggregate points into one row per slice, with its `items` and transition table (`moves`).

    The items are the slice's `own_count` points, followed by those its last group could include.
    An item's `stop` is the exclusive end index of a group starting at that item.
    """
    max_age_window = slice_window(keys).rangeBetween(
        Window.unboundedPreceding, to_micros(max_age) - 1
    )
    stop = least(count("*").over(max_age_window).cast("int"), col("index") + max_size)
    own_count = col("own_count")
    # Every group except the last is either full or consumes `max_age` of the slice's duration.
    max_groups = ceil(own_count / max_size + col("duration") / to_micros(max_age)) + 1
    # A group started earlier cannot extend past one started at the slice's first point.
    skips = sequence(lit(0), least(col("items")[0]["stop"], own_count))

    def build_transition(boundaries: Column) -> Column:
        return _make_state(element_at(boundaries, -1) - own_count, size(boundaries) - 1)

    slices = (
        sliced_points.withColumn("stop", stop)
        .groupBy(*keys, "slice")
        .agg(
            sort_array(collect_list(struct("index", "stop", *payload_cols))).alias(
                "items"
            ),
            count_if("is_own").cast("int").alias("own_count"),
            (F.max("time_us") - F.min("time_us")).alias("duration"),
        )
        .filter(own_count > 0)
        .withColumn("most_groups", least(own_count, max_groups))
        .withColumn(
            "moves", transform(skips, lambda skip: _pack_slice(skip, build_transition))
        )
    )
    return materialize(slices, "packing")


def _pack_slice(skip: Column, finish: Callable[[Column], Column]) -> Column:
    """Pack a slice starting at index `skip`, and apply `finish` to the group boundary indices."""

    def add_group(boundaries: Column, _: Column) -> Column:
        group_start = element_at(boundaries, -1)
        extended = array_append(boundaries, col("items")[group_start]["stop"])
        return when(group_start < col("own_count"), extended).otherwise(boundaries)

    return aggregate(sequence(lit(1), "most_groups"), array(skip), add_group, finish)


def _build_groups(
    slices: DataFrame, keys: Sequence[str], block_size: int, levels: int
) -> DataFrame:
    def split_items(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, size(boundaries)),
            lambda end, i: F.slice("items", boundaries[i] + 1, end - boundaries[i]),
        )

    entry_states = _entries(
        slices.select(*keys, "slice", "moves"), keys, block_size, levels
    )
    groups = posexplode(_pack_slice(col("entry.skip"), split_items)).alias(
        "in_slice", "members"
    )
    return (
        _with_entry_states(slices, entry_states, keys)
        .select(*keys, "entry", groups)
        .select(
            *keys,
            (col("entry.groups") + col("in_slice") + 1).alias("group_no"),
            "members",
        )
    )


def _entries(
    slices: DataFrame, keys: Sequence[str], block_size: int, levels: int
) -> DataFrame:
    """Compute each slice's `entry` state: its actual skip and the number of preceding groups.

    A block has a transition table just like a slice, so block entry states are computed recursively.
    """
    parts = col("parts")
    block = floor_div(col("slice"), block_size) if levels else lit(0)
    blocks = (
        slices.withColumn("block", block)
        .groupBy(*keys, "block")
        .agg(sort_array(collect_list(struct("slice", "moves"))).alias("parts"))
        .withColumnRenamed("block", "slice")
    )
    if levels:
        transitions = transform(
            parts[0]["moves"],
            lambda _, skip: aggregate(parts, _make_state(skip, lit(0)), _advance_state),
        )
        composed = blocks.select(*keys, "slice", transitions.alias("moves"))
        blocks = _with_entry_states(
            blocks, _entries(composed, keys, block_size, levels - 1), keys
        )
    else:
        blocks = blocks.withColumn("entry", _make_state(lit(0), lit(0)))

    states = aggregate(
        F.slice(parts, 1, size(parts) - 1),
        array("entry"),
        lambda acc, part: array_append(acc, _advance_state(element_at(acc, -1), part)),
    )
    slice_states = arrays_zip(parts["slice"], states)
    return blocks.select(*keys, inline(slice_states).alias("slice", "entry"))


def _with_entry_states(
    slices: DataFrame, entry_states: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: materialized slices compress so well that Spark would broadcast them.
    return slices.join(entry_states.hint("merge"), [*keys, "slice"])


def _make_state(skip: Column, group_count: Column) -> Column:
    return struct(skip.alias("skip"), group_count.cast("bigint").alias("groups"))


def _advance_state(state: Column, part: Column) -> Column:
    """Apply a slice's or block's transition to `state`, returning the new skip and group count."""
    transition = part["moves"][state["skip"]]
    return _make_state(transition["skip"], state["groups"] + transition["groups"])
