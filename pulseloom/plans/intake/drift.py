"""Schema drift detection: payload fields and types compared with the fixed record schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
)

from pulseloom.functions.strict_json import (
    is_json_object,
    parse_json_members,
    json_type,
)
from pulseloom.functions.times import utc_day
from pulseloom.schema import RECORD_COLUMNS
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize


def daily_member_types(posts: DataFrame) -> DataFrame:
    """Count posts per UTC day, top-level JSON member name and JSON type.

    Every payload that is a single JSON object is included, valid or not, and `post_share` is
    relative to that daily total. `schema_fit` is `undeclared` for a name missing from the record
    schema, and otherwise `expected` or `unexpected` depending on whether the type matches.
    """

    def build_member_struct(name: Column, value_type: Column) -> Column:
        return struct(name.alias("member_name"), value_type.alias("json_type"))

    payload = col("payload")
    name = col("member_name")
    members = transform(
        parse_json_members(payload),
        lambda member: build_member_struct(member["name"], json_type(member["value"])),
    )
    # A sentinel with a null name represents the payload, so one pass counts members and payloads.
    payload_sentinel = build_member_struct(lit(None).cast("string"), lit("object"))
    counts = materialize(
        posts.filter(is_json_object(payload))
        .select("received_at", inline(array_append(members, payload_sentinel)))
        .groupBy(
            utc_day("received_at").alias("received_day"), "member_name", "json_type"
        )
        .agg(
            count("*").alias("post_count"),
            F.min("received_at").alias("first_received_at"),
        ),
        "member-types",
    )
    daily_totals = counts.filter(name.isNull()).select(
        "received_day", col("post_count").alias("objects")
    )
    return (
        counts.filter(name.isNotNull())
        .join(daily_totals, "received_day")
        .withColumns(
            {
                "post_share": col("post_count") / col("objects"),
                "schema_fit": _schema_conformance(),
            }
        )
        .drop("objects")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON members and types sent each day, including those not in the schema."""
    return daily_member_types(read_table(spark, data_dir, "device_posts"))


def _schema_conformance() -> Column:
    name = col("member_name")
    declared_type = when(name == "heart_rate", "integer").otherwise("string")
    return (
        when(~name.isin(*RECORD_COLUMNS), "undeclared")
        .when(col("json_type") == declared_type, "expected")
        .otherwise("unexpected")
    )
