"""Shared test data builders and assertion helpers. All patients and readings are synthetic."""

import json
import math
import time
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from pulseloom.schema import TABLE_SCHEMAS

START = datetime(2026, 5, 29, 10, 0, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def label_for(rate, activity) -> str:
    if rate is not None and rate < 50:
        return "low_alert"
    if rate is not None and rate >= 110:
        return "critical_alert" if activity == "rest" else "high_alert"
    return "normal"


def make_reading(
    seconds=0, rate=70, activity="rest", patient="p1", device="d1", **overrides
) -> dict:
    """Build a `readings` row that is valid and on time by default, then apply `overrides`."""
    return {
        "patient_id": patient,
        "device_id": device,
        "timestamp_text": f"{at(seconds).isoformat()}Z",
        "heart_rate": rate,
        "activity": activity,
        "alert_type": label_for(rate, activity),
        "file_name": "batch_1.json",
        "landed_at": at(seconds + 1),
        **overrides,
    }


def payload(
    seconds=0, rate=70, activity="rest", patient="p1", device="d1", **overrides
) -> str:
    record = {
        "patient_id": patient,
        "device_id": device,
        "timestamp": f"{at(seconds).isoformat()}Z",
        "heart_rate": rate,
        "activity": activity,
    }
    return json.dumps(record | overrides)


def make_stored_line(seconds=0, rate=70, activity="rest", **overrides) -> str:
    return payload(
        seconds, rate, activity, alert_type=label_for(rate, activity), **overrides
    )


def make_post(
    post_id: int, body: str | None, seconds: float = 0, node: str = "n1"
) -> dict:
    return {
        "post_id": post_id,
        "ingest_node": node,
        "received_at": at(seconds),
        "payload": body,
    }


def make_posts(bodies) -> list[dict]:
    return [make_post(post_id, body) for post_id, body in enumerate(bodies)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(directory: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file with the schema of `table_name` to `directory`."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(directory / temp_path.name[1:])


def write_data_dir(directory: Path, **tables: list[dict]) -> str:
    """Write the given tables to `directory` and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def read_visible_lines(directory: Path | str) -> list[str]:
    """Read lines from the non-hidden files in a flat directory, as a non-Spark consumer would."""
    files = [path for path in Path(directory).iterdir() if path.name[0] not in "._"]
    return [
        line for path in files for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")

    return df.mapInArrow(inject_failure, df.schema)


def wait_until(is_done, seconds: float = 120) -> None:
    deadline = time.monotonic() + seconds
    while not is_done():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def collect_sorted(rows):
        rows = rows if isinstance(rows, list) else rows.collect()
        return sorted(map(tuple, rows), key=_row_sort_key)

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
