"""Tests for payload parsing, validation and enrichment, using synthetic and malformed payloads."""

import json
import random
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from pulseloom.operators.lines import with_parsed_record
from pulseloom.operators.posts import validate_posts, enriched_payload, route_posts
from pulseloom.plans.intake.posts import enrich_post_bodies
from pulseloom.schema import ACTIVITIES, ALERT_TYPES, RECORD_COLUMNS
from pulseloom.sql_definitions import sql_definitions
from tests.support import make_df, label_for, make_posts, payload, run_sql

VALID_PAYLOAD = payload()


def payload_with_extra_members(members: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {members}}}"


def create_posts_df(spark, payloads):
    return make_df(spark, "device_posts", make_posts(payloads))


def parse_raw_members(text: str) -> list[tuple]:
    """Parse a JSON object into ordered pairs, preserving duplicate keys and float literals."""
    return json.loads(
        text, object_pairs_hook=list, parse_float=lambda digits: ("number", digits)
    )


def test_parser_accepts_only_a_single_strict_json_object(spark):
    accepted = [
        VALID_PAYLOAD,
        "{}",
        f" \t\r\n{VALID_PAYLOAD}\n",
        payload_with_extra_members('"error": "x", "deep": [[{"a": []}]]'),
    ]
    rejected = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        '"{}"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD},",
        f"{VALID_PAYLOAD}]}}",
        f'{VALID_PAYLOAD}],"other":[1',
        f"{VALID_PAYLOAD} // comment",
        f"\ufeff{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD}\x00",
        VALID_PAYLOAD.replace('"', "'"),
        payload_with_extra_members('"x": NaN'),
        payload_with_extra_members('"x": 01'),
        payload_with_extra_members('"x": [1,]'),
        payload_with_extra_members('"x": "raw\ttab"'),
        payload_with_extra_members('"x": "\\q"'),
        payload_with_extra_members("x: 1"),
        payload_with_extra_members(f'"{"n" * 60_000}\\q": 1'),
    ]
    parsed = with_parsed_record(
        create_posts_df(spark, accepted + rejected), "payload"
    ).collect()
    assert [row.payload for row in parsed if row.is_object] == accepted
    assert {(row.patient_id, row.heart_rate) for row in parsed[len(accepted) :]} == {
        (None, None)
    }


def test_validation_reports_all_rejection_reasons(spark):
    cases = {
        VALID_PAYLOAD: "",
        payload(rate=30, patient="", device="17", alert_type=None): "",
        payload(rate=250, patient="true", device="[1]", note='"250"'): "",
        "{}": "missing_patient_id,missing_device_id,missing_timestamp,missing_heart_rate,"
        "missing_activity",
        payload(patient=17, device=["d1"]): "bad_patient_id,bad_device_id",
        payload(patient=True, device=None): "bad_patient_id,missing_device_id",
        payload(timestamp="2026-05-29 10:00:00Z"): "bad_timestamp",
        payload(activity="Rest", alert_type=""): "bad_activity,bad_alert_type",
        VALID_PAYLOAD.replace("heart_rate", "Heart_Rate"): "missing_heart_rate",
        VALID_PAYLOAD.replace("heart_rate", "heart\\u005frate"): "",
        payload_with_extra_members(
            '"patient_id": 1e400, "device_id": -1e400'
        ): "bad_patient_id,bad_device_id",
        payload(patient='"Infinity"', device="1e400"): "",
        payload_with_extra_members('"heart_rate": null'): "missing_heart_rate",
        '{"heart_rate": "70", "patient_id": 1, ' + payload(patient="1")[1:]: "",
        payload_with_extra_members(
            '"patient_id": "1", "patient_id": 1'
        ): "bad_patient_id",
    }
    for rate in (
        "29",
        "251",
        "70.0",
        "7e1",
        '"70"',
        '"\\u0037\\u0030"',
        "true",
        "[70]",
        "9" * 30,
    ):
        cases[payload_with_extra_members(f'"heart_rate": {rate}')] = "bad_heart_rate"
    validated_df = validate_posts(create_posts_df(spark, cases))
    assert dict(validated_df.select("payload", "reasons").collect()) == cases


def test_extracts_non_string_values_without_precision_loss(spark):
    values = ["1e400", "-1e-400", "72.000000000000000000001", "7e1", "0.1", "9" * 1500]
    values += ['[1.00000000000000000001, "],"]', '{"heart_rate": 1e999, "b": [{}]}']
    payloads = [f'{{"heart_rate": {value}}}' for value in values]
    payloads += [
        payload_with_extra_members(f'"heart\\u005frate" :\n{value} , "x": 2e400')
        for value in values
    ]
    rows = with_parsed_record(create_posts_df(spark, payloads), "payload").collect()
    extracted = [json.loads(row.heart_rate_text, parse_float=Decimal) for row in rows]
    assert extracted == [json.loads(value, parse_float=Decimal) for value in values] * 2


def mutate_payload(rng: random.Random) -> str:
    """Apply one to three random mutations to a valid payload."""
    text = rng.choice(
        [VALID_PAYLOAD, payload(patient="7", alert_type="normal", x=[{"y": 1.5}, None])]
    )
    snippets = [
        *'{}[]":,\\ \n\t\x0c\x00-+.e07Zé',
        "",
        "null",
        "\\u0037",
        '"a":1,',
        '{"a":1,"a":2}',
    ]
    snippets += [f'"{name}":' for name in RECORD_COLUMNS]
    for _ in range(rng.randint(1, 3)):
        offset = rng.choice(
            [match.end() for match in re.finditer(r"^|[{:,] ?|\d", text)]
        )
        text = (
            text[:offset]
            + rng.choice(snippets)
            + text[offset + rng.choice([0, 1, 2, 4]) :]
        )
    return text


def validate_with_python(text: str) -> tuple[bool, bool]:
    """Return (is_object, is_valid) for a payload, using Python's JSON parser as a reference."""
    try:
        record = json.loads(text)
    except ValueError:
        return False, False
    if not isinstance(record, dict):
        return False, False
    timestamp = str(record.get("timestamp"))
    rate = record.get("heart_rate")
    try:
        datetime.fromisoformat(timestamp)
    except ValueError:
        return True, False
    return True, (
        bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", timestamp))
        and all(
            isinstance(record.get(name), str) for name in ("patient_id", "device_id")
        )
        and type(rate) is int
        and 30 <= rate <= 250
        and record.get("activity") in ACTIVITIES
        and record.get("alert_type") in (None, *ALERT_TYPES)
    )


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(2)
    routed_df = route_posts(
        create_posts_df(spark, [mutate_payload(rng) for _ in range(30_000)])
    )
    df = routed_df.select(
        "payload", "is_object", "is_valid", "alert_type", enriched_payload()
    )
    outcomes = Counter()
    for body, is_object, is_valid, alert_type, enriched_json in df.collect():
        assert (is_object, is_valid) == validate_with_python(body), body
        assert not is_valid or json.loads(enriched_json) == json.loads(body) | {
            "alert_type": alert_type
        }
        outcomes[is_object, is_valid] += 1
    assert len(outcomes) == 3 and min(outcomes.values()) > 300


def test_routes_by_alert_status_and_preserves_existing_alert_type(spark):
    payloads = [
        payload(rate=130, alert_type="normal"),
        payload(alert_type="low_alert"),
        "{",
    ]
    routed_df = route_posts(create_posts_df(spark, payloads)).select(
        "alert_status", "route", "alert_type"
    )
    assert [tuple(row) for row in routed_df.collect()] == [
        ("critical_alert", "alerts", "normal"),
        ("normal", "normal", "low_alert"),
        (None, None, None),
    ]


def random_member(rng: random.Random, depth: int = 0) -> str:
    names = ["a", "b c", "alert_type_2", '\\"alert_type\\"'] + ["alert_type"] * depth
    values = ["null", "1.10", "1e400", "-0", "9" * 30]
    values += ['"alert_type"', '"},{\\"\\\\"', '"é\\n\u2028"']
    value = rng.choice(values)
    if depth < 2 and rng.random() < 0.4:
        inner = ",".join(random_member(rng, depth + 1) for _ in range(rng.randrange(3)))
        value = rng.choice([f"{{{inner}}}", f"[{value}, {{{inner}}}]"])
    whitespace = rng.choice(["", " ", "\r\n\t"])
    return f'{whitespace}"{rng.choice(names)}"{whitespace}:{value}'


def test_enrichment_is_idempotent_and_only_sets_alert_type(spark):
    rng = random.Random(3)
    labels = [
        '"alert_type":null',
        '"alert_type" : "low_alert"',
        '"alert\\u005ftype":"high_alert"',
    ]
    payloads = []
    for _ in range(300):
        members = VALID_PAYLOAD[1:-1].split(", ") + rng.sample(labels, rng.randrange(3))
        members += [random_member(rng) for _ in range(rng.randrange(4))]
        rng.shuffle(members)
        payloads.append(rng.choice(["{%s}", " {%s }\n"]) % ",".join(members))
    large_members = [{"text": '\\"' * 200_000}, {f"k{n}": [n] for n in range(30_000)}]
    payloads += [payload(alert_type=None, **members) for members in large_members]

    def enrich(texts):
        rows = (
            route_posts(create_posts_df(spark, texts))
            .select(enriched_payload())
            .collect()
        )
        return [row[0] for row in rows]

    enriched = enrich(payloads)
    for body, first_pass, second_pass in zip(
        payloads, enriched, enrich(enriched), strict=True
    ):
        other_members = [
            member for member in parse_raw_members(body) if member[0] != "alert_type"
        ]
        alert_type = json.loads(body).get("alert_type") or "normal"
        assert (
            parse_raw_members(first_pass)
            == parse_raw_members(second_pass)
            == [*other_members, ("alert_type", alert_type)]
        )
        assert "\n" not in first_pass and "\r" not in first_pass


def test_enriched_sample_posts_equal_payload_plus_alert_type(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    posts = pq.read_table(
        f"{data_dir}/device_posts.parquet", columns=["post_id", "payload"]
    )
    payloads_by_id = {row["post_id"]: row["payload"] for row in posts.to_pylist()}
    _, valid_rows = run_sql(data_dir, sql_definitions()["routed_posts"])

    rows = enrich_post_bodies(spark, data_dir).collect()
    assert sorted(row.post_id for row in rows) == sorted(row[0] for row in valid_rows)
    for row in rows:
        record = json.loads(payloads_by_id[row.post_id])
        assert row.alert_status == label_for(record["heart_rate"], record["activity"])
        assert row.alert_type == (record.get("alert_type") or row.alert_status)
        assert json.loads(row.enriched_json) == record | {"alert_type": row.alert_type}
