"""Compare the distributed operators with sequential reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pulseloom.operators.chains import throttle_points
from pulseloom.operators.components import find_connected_components
from pulseloom.operators.packing import pack_by_age_or_size
from pulseloom.operators.percentiles import (
    exact_percentiles,
    histogram,
    high_cardinality_median,
)
from pulseloom.operators.positions import with_position
from pulseloom.operators.runs import find_value_runs
from pulseloom.operators.sessions import (
    aggregate_cell_spans,
    with_time_cell,
    merge_spans,
)
from pulseloom.operators.slices import assign_time_slices
from pulseloom.session import overridden
from pulseloom.sources.tables import read_table
from tests.support import assert_same_rows, at

TEN_SECONDS = timedelta(seconds=10)


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_timelines(smallest_step: float) -> dict[str, list]:
    """Generate timestamps per key: dense, bursty, exactly on the threshold, sparse and single."""
    rng = random.Random(5)
    steps = {
        "dense": rng.choices([smallest_step, 0.5, 1], k=900),
        "bursty": rng.choices(
            [smallest_step] * 12 + [3, 9.999999, 10, 10.000001, 700], k=400
        ),
        "on the limit": [5] * 100,
        "sparse": [4_000] * 10,
        "alone": [0],
    }
    return {
        key: [at(second) for second in accumulate(gaps)] for key, gaps in steps.items()
    }


def pack_sequentially(points: list[tuple], max_size: int) -> list[tuple]:
    groups = defaultdict(list)
    for key, time, point_id in sorted(points):
        last_group = groups[key][-1] if groups[key] else None
        if (
            last_group
            and len(last_group) < max_size
            and time - last_group[0][0] < TEN_SECONDS
        ):
            last_group.append((time, point_id))
        else:
            groups[key].append([(time, point_id)])
    return [
        (key, group_no, [point_id for _, point_id in group])
        for key, key_groups in groups.items()
        for group_no, group in enumerate(key_groups, start=1)
    ]


def make_points_with_ids(timelines: dict[str, list]) -> list[tuple]:
    points = [(key, time) for key, timeline in timelines.items() for time in timeline]
    random.Random(6).shuffle(points)
    return [(*point, point_id) for point_id, point in enumerate(points)]


def test_throttle_keeps_first_point_of_each_age_based_group(spark):
    points = make_points_with_ids(make_timelines(smallest_step=0.001))
    df = spark.createDataFrame(points, "key string, event_time timestamp, name long")
    expected = [
        points[ids[0]][:2] for _, _, ids in pack_sequentially(points, len(points))
    ]
    assert_same_rows(throttle_points(df, ["key"], TEN_SECONDS), expected)


@pytest.mark.parametrize(
    ("max_size", "tuning"),
    [(20, {}), (1, {}), (7, {"sizes_per_slice": 1, "block_size": 6})],
)
def test_packing_by_age_or_size(spark, max_size, tuning):
    points = make_points_with_ids(
        make_timelines(smallest_step=0) | {"one instant": [at(0)] * 700}
    )
    df = spark.createDataFrame(points, "key string, time timestamp, name long")
    packed_df = pack_by_age_or_size(
        df, ["key"], TEN_SECONDS, max_size, time="time", tiebreak="name", **tuning
    )
    assert_same_rows(
        packed_df.select("key", "group_no", "members.name"),
        pack_sequentially(points, max_size),
    )


def test_positions_are_sequential_per_key_across_partitions(spark):
    sizes = {"busy": 500, "quiet": 20, "single": 1}
    expected = [(key, 3 * n, n) for key, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(
        [row[:2] for row in reversed(expected)], "key string, value long"
    )
    assert_same_rows(with_position(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize(("max_gap", "min_points"), [(None, 1), (TEN_SECONDS, 4)])
def test_runs_continue_across_slices(spark, max_gap, min_points):
    rng, points, expected = random.Random(7), [], []
    for key, times in make_timelines(smallest_step=0.001).items():
        values = list(accumulate(rng.random() < 0.04 for _ in times))
        points += [(key, time, value % 2) for time, value in zip(times, values)]
        gap_limit, padded_times = max_gap or timedelta.max, [*times, None]
        boundaries = [
            n
            for n in range(1, len(times))
            if values[n] != values[n - 1] or times[n] - times[n - 1] > gap_limit
        ]
        expected += [
            (
                key,
                values[start] % 2,
                times[start],
                times[end - 1],
                end - start,
                padded_times[end],
            )
            for start, end in pairwise([0, *boundaries, len(times)])
            if end - start >= min_points
        ]
    df = spark.createDataFrame(points, "key string, event_time timestamp, value int")
    sliced_df = assign_time_slices(df, width=2 * TEN_SECONDS)
    runs = find_value_runs(
        sliced_df, ["key"], "value", max_gap=max_gap, min_points=min_points
    )
    assert_same_rows(runs, expected)


def test_sessions_split_only_when_gap_exceeds_threshold(spark):
    timelines = make_timelines(smallest_step=0)
    expected = []
    for key, timeline in timelines.items():
        for time in timeline:
            if (
                expected
                and expected[-1][0] == key
                and time - expected[-1][2] <= TEN_SECONDS
            ):
                expected[-1][2] = time
            else:
                expected.append([key, time, time])
    df = spark.createDataFrame(
        make_points_with_ids(timelines), ["key", "event_time", "name"]
    )
    spans = aggregate_cell_spans(with_time_cell(df, TEN_SECONDS), ["key"])
    assert_same_rows(merge_spans(spans, ["key"], TEN_SECONDS), expected)


def test_percentiles_and_medians_are_exact(spark):
    rng = random.Random(8)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 3, 20, 501)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key int, value long")
    quantiles = {"least": 0.0, "low": 0.05, "middle": 0.5, "greatest": 1.0}
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", quantiles),
        [
            (key, key, *np.quantile(v, list(quantiles.values())).tolist())
            for key, v in groups.items()
        ],
    )
    assert_same_rows(
        high_cardinality_median(
            histogram(df, ["key"], "value"), ["key"], "value", band_width=7
        ),
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    nodes = random.Random(9).sample(range(1_000), 300)
    chain = nodes[:150]
    star = nodes[150:290]
    cycle = nodes[290:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    components = (chain, star, cycle)
    assert_same_rows(
        roots, [(n, min(comp)) for comp in components for n in comp if n != min(comp)]
    )
