"""Check JSON member names and types against Python's parser. Edge-case payloads are synthetic."""

import json
import random
from collections import Counter

from pulseloom.plans.intake.drift import daily_member_types
from tests.support import assert_same_rows, make_df, make_posts

NAMES = ["", "a", r"\u0061", "A", r"q\":,{", "é", r"\ud83d\udc93", "\\\\", "heart_rate"]
SCALARS = [
    "0",
    "-0",
    "9" * 1200,
    "1.0",
    "1e400",
    "2E0",
    "true",
    "null",
    '"7"',
    r'"}\":,["',
    '""',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[{}]",
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"\n"}',
    '{"a":1}{"b":2}',
]
TYPES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def random_json_object(rng: random.Random, depth: int = 0) -> str:
    def whitespace() -> str:
        return rng.choice(["", " ", "\r\n\t"])

    def random_value() -> str:
        if depth > 1 or rng.random() < 0.7:
            return rng.choice(SCALARS)
        nested = random_json_object(rng, depth + 1)
        return rng.choice([nested, "[]", f"[1, {nested}]"])

    names = rng.choices(NAMES, k=rng.randrange(6))
    members = ",".join(
        f'{whitespace()}"{name}"{whitespace()}:{whitespace()}{random_value()}'
        for name in names
    )
    return f"{whitespace()}{{{members}{whitespace()}}}{whitespace()}"


def test_counts_members_regardless_of_escaping_size_and_nesting(spark):
    rng = random.Random(3)
    objects = [random_json_object(rng) for _ in range(500)] + [
        f'{{"{"n" * 60_000}\\n": 1}}'
    ]
    expected = Counter(
        (name, TYPES[type(value)])
        for text in objects
        for name, value in json.loads(text).items()
    )
    actual_df = daily_member_types(
        make_df(spark, "device_posts", make_posts(objects + MALFORMED_PAYLOADS))
    )
    assert_same_rows(
        actual_df.select("member_name", "json_type", "post_count", "post_share"),
        [(*member, count, count / len(objects)) for member, count in expected.items()],
    )
