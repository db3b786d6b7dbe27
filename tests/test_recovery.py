"""Tests for recovery from rejected posts, clock skew and lost checkpoints, using synthetic data."""

import json

import pytest

from pulseloom.operators.posts import route_posts
from pulseloom.operators.repairs import repair_posts
from pulseloom.plans.archive.clocks import ORIGINAL_TIMESTAMP, repair_clocks
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import stream_parquet
from pulseloom.streaming.profiles import start_guarded_profiles
from pulseloom.streaming.runtime import UNTIL_DRAINED, monitor_queries
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    make_df,
    make_posts,
    payload,
    make_reading,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

VALID_PAYLOAD = payload()

# Each case pairs a payload with its expected recovered (item_no, heart_rate, alert_type) rows.
RECOVERABLE_CASES = [
    (payload(rate="045"), [(1, 45, "low_alert")]),
    (payload(rate="72").replace('"72"', r'"\u00372"'), [(1, 72, "normal")]),
    (payload(rate=120, activity="  ReST "), [(1, 120, "critical_alert")]),
    (payload(alert_type=" HIGH_ALERT"), [(1, 70, "high_alert")]),
    (payload(rate=40, alert_type={"level": 1}), [(1, 40, "low_alert")]),
    (
        VALID_PAYLOAD[:-1] + ', "alert_type": "low_alert", "alert_type": 7}',
        [(1, 70, "normal")],
    ),
    (payload(timestamp="2026-05-29 10:00:00"), [(1, 70, "normal")]),
    (payload(timestamp="2026-05-29 11:00:00.000+01:00"), [(1, 70, "normal")]),
    (f'{{"data": 1, "data": {VALID_PAYLOAD}}}', [(1, 70, "normal")]),
    (
        f' [null, "],", [{VALID_PAYLOAD}],\n{{"a": {VALID_PAYLOAD}}}, {VALID_PAYLOAD}] ',
        [(4, 70, "normal"), (5, 70, "normal")],
    ),
    (
        f'[{VALID_PAYLOAD[:-1]}, "{"n" * 60_000}": {"[" * 2000}{"]" * 2000}}}]',
        [(1, 70, "normal")],
    ),
]
UNRECOVERABLE_PAYLOADS = [
    *(
        payload(rate=rate)
        for rate in ("0072", " 72", "72\n", "٧٢", "72.0", 72.0, "999", "")
    ),
    *(payload(activity=activity) for activity in ("\trest", "wal\u212aing", None)),
    *(
        payload(timestamp=text)
        for text in ("2026-05-29", "2026-02-30 10:00:00", 1780048800)
    ),
    payload(patient=7, rate="72"),
    *(
        f"[{VALID_PAYLOAD}{suffix}"
        for suffix in ("", ",]", "] x", "],[1]", '],"a":1', '],"a":[1]')
    ),
    f'{{"a": {{"b": {VALID_PAYLOAD}}}}}',
    f'{{"a": {VALID_PAYLOAD}, "b": null}}',
    f'{{"a": [{VALID_PAYLOAD}]}}',
    *(None, "", "[]", "{}", "7", json.dumps(VALID_PAYLOAD)),
]


def test_repairs_only_formatting_errors(spark):
    posts_df = make_df(
        spark,
        "device_posts",
        make_posts([body for body, _ in RECOVERABLE_CASES] + UNRECOVERABLE_PAYLOADS),
    )
    items = route_posts(repair_posts(posts_df)).collect()
    recovered = [item for item in items if item.is_valid]
    assert_same_rows(
        [
            (item.post_id, item.item_no, item.heart_rate, item.alert_type)
            for item in recovered
        ],
        [
            (post_id, *item)
            for post_id, (_, expected) in enumerate(RECOVERABLE_CASES)
            for item in expected
        ],
    )
    assert {item.event_time for item in recovered} == {at(0)}
    assert len({item.post_id for item in items}) == len(RECOVERABLE_CASES) + len(
        UNRECOVERABLE_PAYLOADS
    )


def test_clock_repair_applies_shared_offset_and_is_idempotent(spark, tmp_path):
    unchanged = [
        make_reading(300, landed_at=at(0)),
        make_reading(0, landed_at=at(365 * 86_400)),
        make_reading(3_600, rate=0, landed_at=at(0)),
        make_reading(timestamp_text=None),
    ]
    ahead = [
        make_reading(3_600, landed_at=at(0.5)),
        *[make_reading(3_610, landed_at=at(40))] * 2,
    ]
    reset = make_reading(timestamp_text="0001-01-02T00:00:00Z", landed_at=at(7))
    repairs_df = repair_clocks(
        make_df(spark, "readings", [*unchanged, *ahead, reset]), f"{tmp_path}/1"
    )
    assert_same_rows(
        repairs_df.select("clock_fault", "corrected_time"),
        [
            ("ahead", at(0.5)),
            ("ahead", at(10.5)),
            ("ahead", at(10.5)),
            ("reset", at(7)),
        ],
    )

    corrected_df = spark.read.parquet(f"{tmp_path}/1")
    timestamps = [
        f"2026-05-29T10:00:{second}Z" for second in ("00.5", "10.5", "10.5", "07")
    ]
    expected = [(*row.values(), None) for row in unchanged] + [
        (*(row | {"timestamp_text": timestamp}).values(), row["timestamp_text"])
        for row, timestamp in zip([*ahead, reset], timestamps)
    ]
    assert corrected_df.columns[-1] == ORIGINAL_TIMESTAMP
    assert_same_rows(corrected_df, expected)
    assert repair_clocks(corrected_df, f"{tmp_path}/2").isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/2"), expected)


def test_future_timestamp_is_reported_without_advancing_watermark(spark, tmp_path):
    def run_batch(*readings):
        append_parquet_file(tmp_path / "inbox", "readings", list(readings))
        stream_df = stream_parquet(spark, f"{tmp_path}/inbox", "readings")
        query = start_guarded_profiles(
            stream_df, table_path, f"{tmp_path}/progress", trigger=UNTIL_DRAINED
        )
        (report,) = monitor_queries(query)
        return report.observed["dated_ahead"], report.late_rows

    table_path = f"{tmp_path}/table"
    assert run_batch(
        make_reading(0), make_reading(3_600, patient="fast", landed_at=at(0))
    ) == (1, 0)
    assert run_batch(
        make_reading(5), make_reading(-3_600, patient="late", landed_at=at(5))
    ) == (0, 30)
    windows_df = (
        BatchTable(spark, table_path).read().select("patient_id", "total_readings")
    )
    assert windows_df.collect() == [("p1", 2)] * 30
