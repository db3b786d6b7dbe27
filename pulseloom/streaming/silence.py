"""Inactivity alarms for devices that have stopped sending valid posts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pulseloom.config import TRIGGER_INTERVAL
from pulseloom.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    shift_timestamp,
)
from pulseloom.operators.evaluation import cached
from pulseloom.operators.posts import validate_posts
from pulseloom.operators.sessions import (
    aggregate_cell_spans,
    with_time_cell,
    merge_spans,
)
from pulseloom.sinks.snapshots import UNBOUNDED, TimeRangeColumns
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import stream_table
from pulseloom.streaming.runtime import run_to_completion, start_stream, table_sink

_SCHEMA = (
    "device_id string, span_start timestamp, span_end timestamp, "
    "alarm_at timestamp, resumed_at timestamp"
)


def start_silence_watch(
    posts: DataFrame,
    table: str,
    checkpoint: str,
    *,
    silence: timedelta = timedelta(minutes=10),
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Raise an alarm when a device becomes inactive, and close it when the device resumes.

    The table stores the spans in which each device sent valid posts; `silence_alarms` reads it.
    The stream clock is the latest `received_at` of any post, valid or not, and is saved with each
    commit. Once it is more than `silence` past the end of a span, that span's `alarm_at` is set
    without waiting for another post from the device. Late posts are never dropped: one that fills
    a gap retracts the alarm.
    """
    schema = StructType.fromDDL(_SCHEMA)
    time_range_cols = TimeRangeColumns("span_start", "resumed_at")
    span_table = BatchTable.ensure(
        posts.sparkSession,
        table,
        schema,
        ["device_id", *time_range_cols],
        time_range_cols,
    )

    def update_spans(batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = with_time_cell(batch_df, silence, "received_at")
        with cached(
            aggregate_cell_spans(bucketed_df, ["device_id"], time="received_at")
        ) as batch_spans:
            earliest_micros, latest_micros = batch_spans.agg(
                F.min(unix_micros("span_start")), F.max(unix_micros("span_end"))
            ).first()
            clock_candidates = [
                latest_micros,
                *(
                    span_table.note(last_id)["clock"]
                    for last_id in span_table.batch_ids()[-1:]
                ),
            ]
            clock = max(
                (micros for micros in clock_candidates if micros is not None),
                default=None,
            )

            new_spans = batch_spans.dropna(subset="device_id")
            affected_spans = _get_affected_spans(span_table, new_spans, earliest_micros)
            merged_spans = merge_spans(
                new_spans.unionByName(affected_spans.select(*new_spans.columns)),
                ["device_id"],
                silence,
            )
            updated_spans = _with_alarms(
                merged_spans, silence, timestamp_literal(clock)
            )
            span_table.commit_difference(
                affected_spans, updated_spans, batch_id, note={"clock": clock}
            )

    device_id_if_valid = when(col("is_valid"), col("device_id")).alias("device_id")
    heartbeats = validate_posts(posts).select(device_id_if_valid, "received_at")
    return start_stream(
        heartbeats, table_sink(span_table, update_spans), checkpoint, trigger, "append"
    )


def silence_alarms(spans: DataFrame) -> DataFrame:
    """Return the alarms in a `start_silence_watch` table; `resumed_at` is null for open alarms."""
    return spans.dropna(subset="alarm_at").select(
        "device_id", col("span_end").alias("last_seen_at"), "alarm_at", "resumed_at"
    )


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return each period of device inactivity longer than ten minutes."""
    posts = stream_table(spark, data_dir, "device_posts")
    return silence_alarms(run_to_completion(start_silence_watch, posts).read())


def _get_affected_spans(
    span_table: BatchTable, new_spans: DataFrame, earliest_micros: int | None
) -> DataFrame:
    """Return stored spans that the clock or new activity since `earliest_micros` could change."""
    active_devices = new_spans.select(
        "device_id", lit(True).alias("is_heard")
    ).distinct()
    is_in_range = col("resumed_at").isNull() | (
        col("resumed_at") >= timestamp_literal(earliest_micros)
    )
    first_hour = (
        UNBOUNDED if earliest_micros is None else earliest_micros // to_micros(HOUR)
    )
    return (
        span_table.read(is_in_range, during=[(first_hour, UNBOUNDED)])
        .join(active_devices, "device_id", "left")
        .filter(col("is_heard") | col("alarm_at").isNull())
    )


def _with_alarms(spans: DataFrame, silence: timedelta, clock: Column) -> DataFrame:
    deadline = shift_timestamp("span_end", silence)
    device_window = Window.partitionBy("device_id").orderBy("span_start")
    return spans.withColumns(
        {
            "alarm_at": when(deadline < clock, deadline),
            "resumed_at": lead("span_start").over(device_window),
        }
    )
