"""Edge-case tests for alert rules, event times and statistics."""

import statistics
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from pulseloom import CURRENT_RULES, EARLIER_RULES, AlertRules, Windowing
from pulseloom.functions.alerts import (
    format_alert_line,
    parse_alert_line,
    classify_reading,
    route_by_status,
)
from pulseloom.functions.metrics import clinical_profile, rest_alert_ratio
from pulseloom.functions.times import (
    epoch_micros,
    event_time,
    parse_iso_timestamp,
    timestamp_range_prefilter,
    utc_day,
    utc_hour_of_day,
    format_utc_timestamp,
)
from pulseloom.plans.clinical.profiles import patient_metrics
from tests.support import assert_same_rows, make_df, make_reading

NORMAL = "normal"
LOW = "low_alert"
HIGH = "high_alert"
CRITICAL = "critical_alert"


def test_each_rule_set_classifies_rates_at_threshold_boundaries(spark):
    rule_sets = [
        CURRENT_RULES,
        EARLIER_RULES,
        replace(EARLIER_RULES, critical_at_rest=False),
        AlertRules(low_limit=55, high_limit=100),
    ]
    cases = [
        (-1, "rest", LOW, LOW, LOW, LOW),
        (49, "running", LOW, LOW, LOW, LOW),
        (50, "rest", NORMAL, NORMAL, NORMAL, LOW),
        (109, "rest", NORMAL, NORMAL, NORMAL, CRITICAL),
        (110, "rest", CRITICAL, NORMAL, NORMAL, CRITICAL),
        (110, "sleeping", HIGH, NORMAL, NORMAL, HIGH),
        (111, "rest", CRITICAL, CRITICAL, HIGH, CRITICAL),
        (111, "REST", HIGH, HIGH, HIGH, HIGH),
        (111, None, HIGH, HIGH, HIGH, HIGH),
        (None, "rest", None, None, None, None),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "rate int, activity string"
    )
    labels = [
        classify_reading(col("rate"), col("activity"), rules) for rules in rule_sets
    ]
    assert_same_rows(df.select("*", *labels), cases)


def test_only_normal_status_routes_to_normal(spark):
    cases = [
        (NORMAL, "normal"),
        (LOW, "alerts"),
        (CRITICAL, "alerts"),
        (None, "alerts"),
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "status string")
    assert_same_rows(df.select("status", route_by_status(col("status"))), cases)


def test_alert_line_round_trip(spark):
    df = spark.createDataFrame(
        [
            ("p1", 128, CRITICAL, "rest"),
            ("$1 %s", None, LOW, None),
            ("a|b", 45, LOW, "rest"),
        ],
        "patient string, rate int, status string, activity string",
    )
    line = format_alert_line(*map(col, df.columns))
    complete, with_nulls, ambiguous = df.select(line, parse_alert_line(line)).collect()
    assert complete[0] == (
        "[DEMO ALERT] Paziente: p1 | Battito: 128 | Stato: critical_alert | Attività: rest"
    )
    assert complete[1] == ["p1", "128", CRITICAL, "rest"]
    assert with_nulls[1] == ["$1 %s", "", LOW, ""]
    assert ambiguous[1] is None


def test_timestamps_are_parsed_strictly_as_utc(spark):
    base_time = datetime(2026, 5, 29, 10)
    full_iso = {
        "2026-05-29T10:00:00Z": base_time,
        "2026-05-29T12:30:00+02:30": base_time,
        "2026-05-28T16:00:00-18:00": base_time,
        "2026-05-29T10:00:00.000001Z": base_time.replace(microsecond=1),
        "2024-02-29T00:00:00.5Z": datetime(2024, 2, 29, microsecond=500_000),
    }
    partial_iso = {
        "2026-05-29 10:00:00Z": base_time,
        "2026-05-29T10:00:00": base_time,
        "2026-05-29": base_time.replace(hour=0),
        # This time does not exist in the session time zone because it falls in a DST gap.
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        None,
        "",
        "now",
        "1780048800",
        "2026-05",
        "2026-5-29",
        "2026-05-29Z",
        "2026-05-29T10:00Z",
        "2026-05-29t10:00:00z",
        "2026-05-29T10:00:00Z ",
        "2026-05-29T10:00:00.Z",
        "2026-05-29T10:00:00+0200",
        "2026-05-29T10:00:00+18:01",
        "2026-05-29T10:00:00+01:60",
        "2026-05-29T10:00:00 UTC",
        "2026-05-29T23:59:60Z",
        "2026-02-29T10:00:00Z",
        "２０２６-05-29",
    ]
    expected = [(text, instant, instant) for text, instant in full_iso.items()]
    expected += [(text, instant, None) for text, instant in partial_iso.items()]
    expected += [(text, None, None) for text in invalid]
    df = spark.createDataFrame([row[:1] for row in expected], "text string")
    text = col("text")
    assert_same_rows(
        df.select(text, event_time(text), parse_iso_timestamp(text)), expected
    )


def test_range_prefilter_keeps_in_range_timestamps_in_any_format(spark):
    in_range = ["2026-05-28T06:00:00-18:00", "2026-05-29", "2026-05-30 17:59:58+18:00"]
    out_of_range = [
        "2026-05-27T23:59:59Z",
        "2026-05-31",
        "0001-01-01",
        "9999-12-31T10:00:00Z",
    ]
    df = spark.createDataFrame(
        [(text,) for text in in_range + out_of_range], "text string"
    )

    def apply_prefilter(start, end):
        predicate = timestamp_range_prefilter(
            col("text"), epoch_micros(start), epoch_micros(end)
        )
        return [row.text for row in df.filter(predicate).collect()]

    assert (
        apply_prefilter(datetime(2026, 5, 29), datetime(2026, 5, 29, 23, 59, 59))
        == in_range
    )
    assert apply_prefilter(datetime.min, datetime.max) == in_range + out_of_range


def test_day_hour_and_formatting_use_utc_including_pre_epoch(spark):
    instants = [
        datetime(2026, 1, 1),
        datetime(2026, 7, 1, 23, 59, 59),
        datetime(1969, 12, 31, 23),
    ]
    df = spark.createDataFrame([(instant,) for instant in instants], "t timestamp")
    assert_same_rows(
        df.select(utc_day("t"), utc_hour_of_day("t"), format_utc_timestamp("t")),
        [(instant.date(), instant.hour, str(instant)) for instant in instants],
    )


def test_arrhythmia_requires_rest_alert_ratio_above_half(spark):
    cases = [
        (0, 0, 0.0, "STABLE"),
        (0, 3, 0.0, "PHYSIOLOGICAL EXERTION"),
        (2, 4, 0.5, "PHYSIOLOGICAL EXERTION"),
        (3, 5, 0.6, "ARRHYTHMIA SUSPECTED"),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "resting long, total long")
    counts = col("resting"), col("total")
    assert_same_rows(
        df.select("*", rest_alert_ratio(*counts), clinical_profile(*counts)), cases
    )


def test_statistics_are_exact_across_int32_range(spark):
    rates = {
        "extremes": [2**31 - 1, -(2**31)] * 4,
        "large but close": [2**31 - 1, 2**31 - 2, 2**31 - 4],
        "constant": [72] * 5,
    }
    rows = [
        make_reading(rate=rate, patient=name)
        for name, values in rates.items()
        for rate in values
    ]
    assert_same_rows(
        patient_metrics(make_df(spark, "readings", rows)).select(
            "patient_id", "average_heart_rate", "sdhr"
        ),
        [(name, statistics.fmean(v), statistics.stdev(v)) for name, v in rates.items()],
    )


def test_total_readings_includes_null_rates_and_excludes_null_patient_ids(spark):
    rows = [
        make_reading(rate=60),
        make_reading(rate=None),
        make_reading(rate=40, patient=None),
    ]
    assert_same_rows(
        patient_metrics(make_df(spark, "readings", rows)).select(
            "patient_id", "total_readings", "average_heart_rate", "sdhr", "low_alerts"
        ),
        [("p1", 2, 60.0, None, 0), (None, 0, 40.0, None, 1)],
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: AlertRules(low_limit=120),
        lambda: Windowing(slide=timedelta(0)),
        lambda: Windowing(slide=timedelta(minutes=6)),
        lambda: Windowing(lateness=timedelta(seconds=-1)),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
