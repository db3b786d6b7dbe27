"""Incremental summary table per patient and day, updated as late readings arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulseloom.functions.metrics import (
    merged_total_aggs,
    reading_total_aggs,
    with_metrics,
)
from pulseloom.functions.times import DAY, utc_midnight, utc_day
from pulseloom.operators.readings import valid_readings
from pulseloom.sinks.tables import COMPACT_AFTER, BatchTable
from pulseloom.sources.tables import read_table
from pulseloom.storage import Location, create_scratch_folder

_MERGE_KEYS = ("patient_id", "event_day")


def load_landed_days(readings: DataFrame, path: str) -> list[date]:
    """Upsert each landing day of `readings` into the table at `path` and return the days loaded.

    A batch covers everything that landed on one UTC day, so pass only complete days. Each batch is
    a single commit that also records its day, which makes loads idempotent and resumable.
    The table stores partial aggregates, so a load reads no earlier readings, rewrites only the
    affected rows, and can be backfilled out of order.
    """
    spark = readings.sparkSession
    table = BatchTable.ensure(
        spark, path, _aggregate_load_totals(readings).schema, _MERGE_KEYS
    )
    loaded_days = _get_loaded_days(table)

    # Stage the totals for all pending days in a single scan of the readings.
    staging = Location(spark, create_scratch_folder(spark, "daily-loads")) / "totals"
    pending_totals = _aggregate_load_totals(
        readings.filter(~_landing_day_filter(loaded_days))
    )
    pending_totals.write.partitionBy("last_load_day").parquet(staging.path)
    pending_totals = spark.read.schema(pending_totals.schema).parquet(staging.path)

    new_days = [
        date.fromisoformat(day) for day in staging.partition_values("last_load_day")
    ]
    for day in new_days:
        batch = pending_totals.filter(col("last_load_day") == day)
        loaded_days.add(day)
        metadata = {"loaded_days": sorted(map(date.isoformat, loaded_days))}
        table.commit(
            _merge_with_stored(batch, table.read()), table.next_batch_id(), metadata
        )
    table.compact(COMPACT_AFTER)
    return new_days


def read_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read statistics per patient and day from a table maintained by `load_landed_days`."""
    return with_metrics(BatchTable(spark, path).read()).select(
        *_MERGE_KEYS,
        "total_readings",
        "total_alerts",
        "average_heart_rate",
        "min_heart_rate",
        "max_heart_rate",
        "sdhr",
        "load_count",
        "last_load_day",
    )


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily patient summary one landing day at a time, as the nightly job does."""
    path = f"{create_scratch_folder(spark, 'daily-summary')}/summary"
    load_landed_days(read_table(spark, data_dir, "readings"), path)
    return read_daily_summary(spark, path)


def _get_loaded_days(table: BatchTable) -> set[date]:
    batch_ids = table.batch_ids()
    days = table.note(batch_ids[-1])["loaded_days"] if batch_ids else []
    return set(map(date.fromisoformat, days))


def _landing_day_filter(days: set[date]) -> Column:
    """Match `days` as `landed_at` ranges, so predicate pushdown can skip days already loaded."""
    range_starts = sorted(day for day in days if day - DAY not in days)
    range_ends = sorted(day for day in days if day + DAY not in days)
    landed_at = col("landed_at")
    predicate = lit(False)
    for start, end in zip(range_starts, range_ends):
        predicate |= (landed_at >= utc_midnight(start)) & (
            landed_at < utc_midnight(end + DAY)
        )
    return predicate


def _aggregate_load_totals(readings: DataFrame) -> DataFrame:
    day_cols = utc_day("event_time").alias("event_day"), utc_day("landed_at").alias(
        "last_load_day"
    )
    return (
        valid_readings(readings)
        .groupBy("patient_id", *day_cols)
        .agg(*reading_total_aggs(), lit(1).cast("bigint").alias("load_count"))
    )


def _merge_with_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        stored.join(batch, list(_MERGE_KEYS), "left_semi")
        .unionByName(batch)
        .groupBy(*_MERGE_KEYS)
        .agg(
            *merged_total_aggs(),
            F.sum("load_count").alias("load_count"),
            F.max("last_load_day").alias("last_load_day"),
        )
    )
