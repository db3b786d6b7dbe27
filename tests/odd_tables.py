"""Generators for small edge-case tables. All IDs and corrupt text values are synthetic.

Timestamps fall on and around window, gap, slice and day boundaries. The data is skewed, with about
a third of the rows belonging to one patient, and includes duplicates, ties, conflicting records,
late arrivals and missing fields.
"""

import json
import random
from datetime import timedelta, timezone

from pulseloom.functions.alerts import ALERT_LINE
from pulseloom.schema import ACTIVITIES, ALERT_TYPES, RECORD_COLUMNS
from tests.support import at, make_post, make_reading

SECONDS_PER_DAY = 86_400
MIDNIGHT = 14 * 3_600

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
PATIENTS = [
    "p1",
    "P1",
    "p1 ",
    "",
    "é",
    "e\u0301",
    "a|b",
    "two\nlines",
    "7",
    "\uffee",
    "\U0001f493",
]
STEPS = [0, 0.000001, 2, 2, 5, 5, 9.999999, 10, 10, 30, 60]
GAPS = [60.000001, 90, 300, 300.000001, 600, 601]
RATES = [30, 39, 40, 49, 50, 55, 70, 80, 100, 109, 110, 111, 130, 140, 250]

BAD_VALUES = {
    "patient_id": [None],
    "device_id": [None],
    "heart_rate": [None, 0, -1, 29, 251, 2**31 - 1, -(2**31)],
    "activity": [None, "", "REST", "rest ", "swimming"],
    "alert_type": [None, "", "NORMAL", " low_alert", *ALERT_TYPES],
    "timestamp_text": [
        None,
        "",
        "soon",
        "1780048800",
        "2026",
        "2026-05-29",
        "2026-05-29 10:00:00",
        "2026-05-29T10:00:00",
        "2026-05-29 10:00:00+01:00",
        "2026-05-29T10:00Z",
        " 2026-05-29T10:00:00Z",
        "2026-05-29T10:00:00Z\n",
        "2026-02-30T10:00:00Z",
        "2026-05-29T24:00:00Z",
        "2026-05-29T10:00:60Z",
        "2026-05-29T10:00:00.1234567Z",
        "2026-05-29T10:00:00+18:01",
        "2000-01-01T00:00:03Z",
        "1970-01-01T00:00:00Z",
        "1969-12-31T23:54:59.5Z",
    ],
}
MALFORMED_PAYLOADS = [
    "not json",
    "{",
    "{}",
    "[]",
    "null",
    "42",
    '"text"',
    "{'patient_id': 'p1'}",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    readings = _make_readings(rng)
    return {
        "readings": readings,
        "batch_files": _files(_make_readings(rng), rng),
        "device_posts": _make_posts(_make_readings(rng), rng),
        "flow_log": _make_alert_log(readings, rng),
        "patients": _make_patients(rng),
    }


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for session in range(48):
        patient = "shared" if session % 3 == 0 else rng.choice(PATIENTS)
        device = rng.choice([f"watch of {patient}"] * 8 + ["d1", "d2", "", "p1"])
        event_seconds = rng.randrange(5) * SECONDS_PER_DAY + rng.choice(
            [0, 1_680, MIDNIGHT - 120]
        )
        rate, activity = rng.choice(RATES), "rest"
        change_probability = rng.choice([0.02, 0.5])
        intervals = rng.choice([STEPS + GAPS, STEPS, [0, 0.25], [30]])
        for _ in range(40):
            event_seconds += rng.choice(intervals)
            if rng.random() < change_probability:
                rate = rng.choice(RATES)
                activity = rng.choice(ACTIVITIES)
            rows += _inject_dirty_data(
                make_reading(event_seconds, rate, activity, patient, device),
                event_seconds,
                rng,
            )
    rng.shuffle(rows)
    return rows


def _inject_dirty_data(
    row: dict, event_seconds: float, rng: random.Random
) -> list[dict]:
    row["landed_at"] = at(
        event_seconds
        + rng.choice([0] * 20 + [1, 15, 600, 601, SECONDS_PER_DAY, -600, -3_600])
    )
    row["file_name"] = f"batch_{rng.randrange(20)}.json"
    if rng.random() < 0.1:
        offset = timedelta(minutes=rng.choice([-1_080, -210, 0, 345, 1_080]))
        row["timestamp_text"] = (
            (at(event_seconds) + offset).replace(tzinfo=timezone(offset)).isoformat()
        )
    for column, values in BAD_VALUES.items():
        if rng.random() < 0.004 * len(values):
            row[column] = rng.choice(values)
    duplicates = [
        row,
        row | {"heart_rate": rng.choice(RATES)},
        row | {"landed_at": at(event_seconds + SECONDS_PER_DAY)},
    ]
    return [row] + [duplicate for duplicate in duplicates if rng.random() < 0.04]


def _serialize_row(row: dict, rng: random.Random) -> str:
    record = {
        name: row[column] for name, column in RECORD_COLUMNS.items() if column in row
    }
    if rng.random() < 0.05:
        record[rng.choice(list(record))] = rng.choice(
            ["72", 72.5, 7, True, [1], 10**12]
        )
    if rng.random() < 0.05:
        record["extra"] = {"heart_rate": 1, "alert_type": "nested", "note": 'a "}, \\'}
    fields = list(record.items())
    rng.shuffle(fields)
    text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
    corrupt_variants = [
        text[:-3],
        f"[{text}]",
        text + text,
        f"{text} x",
        f" {text}\r",
        *MALFORMED_PAYLOADS,
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.05 else text


def _files(readings: list[dict], rng: random.Random) -> list[dict]:
    lines = [_serialize_row(row, rng) for row in readings] + ["", " \t", "\r"] * 10
    rng.shuffle(lines)
    files = []
    while lines:
        batch_size = rng.choice([0, 1, 1, 5, 20, 200])
        batch = lines[:batch_size]
        lines = lines[batch_size:]
        files.append(
            {
                "file_name": f"{rng.choice([''] * 8 + ['.', '_'])}batch_{len(files)}.json",
                "landed_at": at(rng.randrange(30) * 1_800),
                "ndjson": "\n".join(batch) + rng.choice(["", "\n"]),
            }
        )
    return files


def _make_posts(readings: list[dict], rng: random.Random) -> list[dict]:
    posts = []
    for post_id, row in enumerate(readings, start=-5):
        if rng.random() < 0.9:
            row = {name: value for name, value in row.items() if name != "alert_type"}
        body = _serialize_row(row, rng)
        if rng.random() < 0.03:
            body = rng.choice([None, "", body.replace(", ", ",\r\n\t")])
        node = "n2" if row["patient_id"] in PATIENTS[:3] else "n1"
        posts.append(
            make_post(post_id, body, node=node) | {"received_at": row["landed_at"]}
        )
    return posts


def _make_alert_log(readings: list[dict], rng: random.Random) -> list[dict]:
    entries = []
    for row in readings[:400]:
        rate = rng.choice([row["heart_rate"]] * 8 + ["072", "fast", 10**10, 249])
        fields = row["patient_id"], rate, row["alert_type"], row["activity"]
        line = ALERT_LINE % tuple("" if field is None else field for field in fields)
        text = rng.choice(
            [line] * 12 + [line[:30], f"{line}\n", f" {line}", "started", None]
        )
        entry = {
            "ingest_node": rng.choice(["n1", ""]),
            "logged_at": row["landed_at"],
            "severity": rng.choice(["WARN", "ERROR"]),
            "log_text": text,
        }
        entries += [entry] * rng.choice([1, 1, 2])
    return entries


def _make_patients(rng: random.Random) -> list[dict]:
    return [
        {
            "patient_id": patient,
            "device_id": rng.choice([f"watch of {patient}", "d1", None]),
            "base_rate": rng.choice([None, 0, 30, 70, 70, 80, 250]),
            "usual_activity": rng.choice([None, *ACTIVITIES]),
            "profile_label": rng.choice([None, "", "typical", "sporty", "slow_pulse"]),
        }
        for patient in ["shared", "never sends", *PATIENTS[1:]]
    ]
