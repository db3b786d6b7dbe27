"""Gap-based sessionization of alerts into episodes, per patient and alert type."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import TRIGGER_INTERVAL
from pulseloom.functions.metrics import (
    merged_rate_range_aggs,
    rate_range_aggs,
    sum_columns,
)
from pulseloom.functions.times import to_micros, micros_between, shift_timestamp
from pulseloom.operators.evaluation import cached
from pulseloom.operators.readings import valid_alerts
from pulseloom.operators.sessions import (
    aggregate_cell_spans,
    with_time_cell,
    merge_spans,
)
from pulseloom.sinks.snapshots import TimeRangeColumns, get_hour_ranges
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import stream_table
from pulseloom.streaming.runtime import run_to_completion, start_stream, table_sink

_KEYS = ["patient_id", "alert_type"]
_BOUND_COLUMNS = {"span_start": "episode_start", "span_end": "episode_end"}


def start_alert_episodes(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    max_gap: timedelta = timedelta(seconds=60),
    sustained_after: timedelta = timedelta(seconds=60),
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a table with one row per alert episode, including open episodes.

    The table serves as the job's state: each batch is merged with the stored episodes in the
    affected hourly partitions. Unlike a session window, this needs no watermark, so an alert that
    arrives days late can still extend an episode or merge two episodes.
    """

    def build_spans(alerts: DataFrame) -> DataFrame:
        aggs = [count("*").alias("alert_count"), *rate_range_aggs()]
        return aggregate_cell_spans(with_time_cell(alerts, max_gap), _KEYS, aggs)

    def build_episodes(spans: DataFrame) -> DataFrame:
        is_sustained = micros_between("span_start", "span_end") >= to_micros(
            sustained_after
        )
        return (
            merge_spans(
                spans,
                _KEYS,
                max_gap,
                [*sum_columns(["alert_count"]), *merged_rate_range_aggs()],
            )
            .withColumn("is_sustained", is_sustained)
            .withColumnsRenamed(_BOUND_COLUMNS)
        )

    alerts = valid_alerts(records).select(*_KEYS, "event_time", "heart_rate")
    schema = build_episodes(build_spans(alerts)).schema
    timeline = TimeRangeColumns(*_BOUND_COLUMNS.values())
    episodes_table = BatchTable.ensure(
        records.sparkSession, table, schema, [*_KEYS, *timeline], timeline
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(build_spans(batch_df)) as new_spans:
            time_bounds = shift_timestamp("span_start", -max_gap), shift_timestamp(
                "span_end", max_gap
            )
            candidates = episodes_table.read(
                during=get_hour_ranges(new_spans, *time_bounds)
            )
            stored_episodes = candidates.join(new_spans, _KEYS, "left_semi")
            stored_spans = stored_episodes.drop("is_sustained").withColumnsRenamed(
                {
                    episode_col: span_col
                    for span_col, episode_col in _BOUND_COLUMNS.items()
                }
            )
            merged_episodes = build_episodes(new_spans.unionByName(stored_spans))
            episodes_table.commit_difference(stored_episodes, merged_episodes, batch_id)

    return start_stream(
        alerts, table_sink(episodes_table, merge_batch), checkpoint, trigger, "append"
    )


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return its alert episodes, flagging those lasting at least a minute."""
    return run_to_completion(
        start_alert_episodes, stream_table(spark, data_dir, "readings")
    ).read()
