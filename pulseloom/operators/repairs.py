"""Repair of posts that contain a valid reading in the wrong format. Values are never imputed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    replace,
    size,
    transform,
    translate,
    when,
)

from pulseloom.functions.strict_json import (
    is_json_array,
    is_json_object,
    parse_json_members,
    split_json_elements,
    decode_json_string,
)
from pulseloom.functions.times import parse_iso_timestamp
from pulseloom.operators.evaluation import with_column_once
from pulseloom.schema import ACTIVITIES, ALERT_TYPES


def repair_posts(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per item, with a one-based `item_no` and the repaired `payload`.

    A JSON object is one item, and an array has one per element. An object whose only member holds
    an object is unwrapped by one level. These repairs are then applied, leaving other members as is:

    - A quoted `heart_rate` of one to three digits is cast to a number.
    - `activity` and `alert_type` are trimmed of spaces and lowercased (ASCII only).
    - An `alert_type` that is still unknown is removed.
    - A `timestamp` has a space separator replaced with `T`, and a missing zone defaults to UTC.

    A post without items passes through unchanged, with a null `item_no`.
    """
    payload = col("payload")
    item = col("item")
    members = col("members")
    items = when(is_json_object(payload), array(payload)).when(
        is_json_array(payload), split_json_elements(payload)
    )
    # Null out the payload before exploding so that a large array is not copied into every row.
    exploded = (
        with_column_once(posts, "items", items)
        .withColumn("payload", when(get("items", 0).isNull(), payload))
        .select(*posts.columns, posexplode_outer("items").alias("position", "item"))
    )
    parsed = with_column_once(
        exploded, "members", when(item.rlike(r"\A\s*\{"), parse_json_members(item))
    )
    first_value = get(members, 0)["value"]
    is_wrapper = (size(members) == 1) & first_value.startswith("{")
    unwrapped = when(is_wrapper, parse_json_members(first_value)).otherwise(members)
    body = array_join(transform(unwrapped, _repair_member), ",")
    repaired_payload = coalesce(concat(lit("{"), body, lit("}")), item, payload)
    return with_column_once(parsed, "payload", repaired_payload).select(
        *posts.columns, (col("position") + 1).alias("item_no")
    )


def _repair_member(member: Column) -> Column:
    """Return the repaired member as JSON text, or null if it should be removed."""
    name = member["name"]
    text = decode_json_string(member["value"])
    normalized = translate(btrim(text, lit(" ")), ascii_uppercase, ascii_lowercase)
    iso_text = replace(text, lit(" "), lit("T"))
    utc_text = concat(iso_text, lit("Z"))
    number = text.try_cast("int").cast("string")
    value = (
        when((name == "heart_rate") & text.rlike(r"\A[0-9]{1,3}\z"), number)
        .when((name == "activity") & normalized.isin(*ACTIVITIES), _quote(normalized))
        .when(
            name == "alert_type",
            when(normalized.isin(*ALERT_TYPES), _quote(normalized)),
        )
        .when(
            (name == "timestamp") & parse_iso_timestamp(iso_text).isNotNull(),
            _quote(iso_text),
        )
        .when(
            (name == "timestamp") & parse_iso_timestamp(utc_text).isNotNull(),
            _quote(utc_text),
        )
        .otherwise(member["value"])
    )
    return concat(member["quoted_name"], lit(":"), value)


def _quote(plain_text: Column) -> Column:
    return concat(lit('"'), plain_text, lit('"'))
