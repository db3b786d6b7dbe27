"""End-to-end tests from raw posts to output tables, small enough to verify by hand."""

from collections import Counter
from math import sqrt

import pytest
from pulseloom.streaming.monitor import monitor_posts_to_profiles
from tests.support import assert_same_rows, make_posts, payload, write_data_dir

pytestmark = pytest.mark.usefixtures("few_partitions")


def test_sliding_profiles_for_five_posts_at_one_minute_intervals(spark, tmp_path):
    payloads = [
        payload(0, 72, "rest", "p001"),
        payload(60, 78, "walking", "p001"),
        payload(120, 130, "rest", "p001"),
        payload(0, 45, "sleeping", "p002"),
        payload(60, 48, "rest", "p002"),
    ]
    data_dir = write_data_dir(tmp_path, device_posts=make_posts(payloads))
    rows = monitor_posts_to_profiles(spark, data_dir).collect()

    suspected = "ARRHYTHMIA SUSPECTED"
    assert Counter(
        (row.patient_id, row.total_readings, row.clinical_profile) for row in rows
    ) == {
        ("p001", 1, "STABLE"): 6,
        ("p001", 2, "STABLE"): 6,
        ("p001", 3, suspected): 18,
        ("p001", 2, suspected): 6,
        ("p001", 1, suspected): 6,
        ("p002", 1, suspected): 12,
        ("p002", 2, suspected): 24,
    }
    window_bounds = "2026-05-29 09:58:00", "2026-05-29 10:03:00"
    assert_same_rows(
        [row for row in rows if row[:2] == window_bounds],
        [
            (*window_bounds, "p001", 280 / 3, sqrt(3052 / 3), 3, 1, suspected),
            (*window_bounds, "p002", 46.5, sqrt(4.5), 2, 2, suspected),
        ],
    )
