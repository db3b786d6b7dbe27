"""Parsing of JSON Lines files into records with the fixed six-field schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, split

from pulseloom.functions.strict_json import parse_integer_member, parse_json_object
from pulseloom.operators.evaluation import with_column_once
from pulseloom.schema import RECORD_COLUMNS


def is_visible(file_name: Column) -> Column:
    """Check that a file name has no leading dot or underscore, which marks an incomplete write."""
    return ~(file_name.startswith(".") | file_name.startswith("_"))


def is_record(line: Column) -> Column:
    """Check that a line is not blank. Corrupt lines still count as records."""
    return line.rlike(r"[^ \t\r]")


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Keep only fully written files; see `is_visible`."""
    return files.filter(is_visible(col("file_name")))


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode `ndjson` into one row per non-blank `line`, with its `line_no` in the file."""
    return (
        files.select("*", posexplode(split("ndjson", "\n")).alias("line_no", "line"))
        .drop("ndjson")
        .filter(is_record(col("line")))
        .withColumn("line_no", col("line_no") + 1)
    )


def with_parsed_record(df: DataFrame, text_column: str = "line") -> DataFrame:
    """Parse JSON text with the fixed schema, without failing on malformed input.

    Adds the six record columns, `is_object`, and `heart_rate_text` (the raw heart rate).
    `heart_rate` is null unless the raw value is a 32-bit integer; the other fields are
    unaffected. All record fields are null if the text is not exactly one JSON object.
    """
    text = col(text_column)
    members = col("members")
    parsed = with_column_once(df, "members", parse_json_object(text, RECORD_COLUMNS))
    fields = {column: members[name] for name, column in RECORD_COLUMNS.items()}
    fields["heart_rate"] = parse_integer_member(
        text, "heart_rate", members["heart_rate"]
    )
    fields["heart_rate_text"] = members["heart_rate"]
    fields["is_object"] = members.isNotNull()
    return parsed.withColumns(fields).drop("members")
