"""Streaming analytics job: statistics and a clinical profile per patient and sliding window.

Records without an event time are dropped; nothing else is validated.

State is keyed by window and patient, with a few integers per row and about
`(length + lateness) / slide` rows per active patient. Tasks pre-aggregate before the shuffle, so
high-volume patients do not cause shuffle skew. The closed-window summary stores panes instead;
see `closing`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import (
    MAX_CLOCK_LEAD,
    PROFILE_WINDOWS,
    RATIO_LIMIT,
    TRIGGER_INTERVAL,
    Windowing,
)
from pulseloom.functions.metrics import PROFILE_METRICS, SUMMARY_METRICS
from pulseloom.functions.times import DAY, MINUTE
from pulseloom.operators.readings import (
    is_future_dated,
    timed_readings,
    drop_future_records,
)
from pulseloom.operators.sliding import (
    profile_display,
    streaming_window_metrics,
    window_metrics,
)
from pulseloom.plans.windows.lateness import losses_by_lateness
from pulseloom.schema import ARRHYTHMIA_SUSPECTED
from pulseloom.session import starting_stream
from pulseloom.sinks.console import DISPLAY_ROWS, show_figures
from pulseloom.sinks.snapshots import TimeRangeColumns
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import read_table, stream_table
from pulseloom.storage import Location, create_scratch_folder
from pulseloom.streaming.closing import WindowCloser
from pulseloom.streaming.deliveries import restored_folder_stream, run_per_delivery
from pulseloom.streaming.runtime import (
    UNTIL_DRAINED,
    monitor_queries,
    run_to_completion,
    start_change_stream,
    start_stream,
    table_sink,
)

_WINDOW_COLUMNS = ("window_start", "window_end", "patient_id")

# To support chained stateful operators, Spark drops late rows using a watermark that lags by one
# batch, so lateness depends on whether a no-data batch ran in between. With a single stateful
# operator, the watermark can reflect all earlier batches and no-data batches are unnecessary.
_EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_profile_stream(
    records: DataFrame,
    table: str | None,
    checkpoint: str,
    *,
    windowing: Windowing = PROFILE_WINDOWS,
    ratio_limit: float = RATIO_LIMIT,
    trigger: timedelta | None = TRIGGER_INTERVAL,
    console_rows: int = 0,
) -> StreamingQuery:
    """Emit the patient windows updated by each trigger.

    Args:
        table: path of the table to upsert into by window and patient, or None to store nothing.
        console_rows: number of rows to print, suspected arrhythmias and recent windows first.
    """
    windows = streaming_window_metrics(timed_readings(records), windowing, ratio_limit)
    with starting_stream(records.sparkSession, _EAGER_WATERMARK_SETTINGS):
        return start_change_stream(
            windows.select(*_WINDOW_COLUMNS, *PROFILE_METRICS),
            table,
            checkpoint,
            trigger,
            key=["window_start", "patient_id"],
            console_rows=console_rows,
            console_order=_urgency_order(),
            timeline=TimeRangeColumns("window_start", "window_start"),
        )


def stream_clinical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile stream over the JSON-lines folder and return each window's final profile."""
    with restored_folder_stream(spark, data_dir) as records:
        return profile_display(run_to_completion(start_profile_stream, records).read())


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after daily deliveries of the archive, restarting before each.

    Late readings are dropped, as they were in the live job. Prints how many readings were
    dropped from some or all of their windows, and the number of (reading, window) pairs lost.
    """
    readings = read_table(spark, data_dir, "readings").drop(
        "device_id", "activity", "file_name"
    )
    _show_late_readings(readings)
    return run_per_delivery(start_profile_stream, readings).read()


def start_guarded_profiles(
    records: DataFrame,
    table: str | None,
    checkpoint: str,
    *,
    max_clock_lead: timedelta = MAX_CLOCK_LEAD,
    **settings,
) -> StreamingQuery:
    """Run `start_profile_stream`, dropping records dated over `max_clock_lead` after they landed.

    They are filtered out before the watermark is computed, so a fast device clock cannot make
    other records late.
    """
    filtered_records = drop_future_records(records, max_clock_lead)
    return start_profile_stream(filtered_records, table, checkpoint, **settings)


def guarded_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after daily deliveries, excluding future-dated readings.

    Prints separate reports for future-dated readings and late readings.
    """
    readings = read_table(spark, data_dir, "readings").drop(
        "device_id", "activity", "file_name"
    )
    future_dated_count = readings.filter(is_future_dated(MAX_CLOCK_LEAD)).count()
    show_figures(
        "readings against the clock limit", {"dated_ahead": future_dated_count}
    )
    _show_late_readings(drop_future_records(readings, MAX_CLOCK_LEAD))
    return run_per_delivery(start_guarded_profiles, readings).read()


def start_closed_windows(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    windowing: Windowing = PROFILE_WINDOWS,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each window to `table` once it is past the lateness limit and cannot change.

    Open windows are kept in the checkpoint for a later batch or run.
    """
    spark = records.sparkSession
    columns = (*_WINDOW_COLUMNS, *SUMMARY_METRICS)
    checkpoint_dir = Location(spark, checkpoint)
    readings = timed_readings(records)
    if (checkpoint_dir / "state").exists():
        raise ValueError(
            f"{checkpoint} keeps its windows in a state store; start from a new one"
        )
    schema = (
        window_metrics(spark.createDataFrame([], readings.schema))
        .select(*columns)
        .schema
    )
    summary_table = BatchTable.ensure(spark, table, schema)

    def append_windows(windows: DataFrame, batch_id: int) -> None:
        summary_table.commit(windows.select(*columns), batch_id)

    closer = WindowCloser(checkpoint_dir / "open-panes", windowing, append_windows)
    input_df = readings.select("patient_id", "event_time", "heart_rate", "alert_type")
    return start_stream(
        input_df, table_sink(summary_table, closer), checkpoint, trigger, mode="append"
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return the summaries of the closed windows."""
    readings = stream_table(spark, data_dir, "readings")
    return run_to_completion(start_closed_windows, readings).read()


def run_live_display(
    records: DataFrame,
    table: str | None,
    checkpoint: str,
    *,
    console_rows: int = DISPLAY_ROWS,
    **settings,
) -> None:
    """Print the updated windows and a progress line at every trigger, until stopped.

    `settings` are passed to `start_profile_stream`, which triggers every 15 seconds by default.
    """
    query = start_profile_stream(
        records, table, checkpoint, console_rows=console_rows, **settings
    )
    for report in monitor_queries(query):
        print(report, flush=True)


def live_console_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live display on all available data and return the windows updated by each batch."""
    folder = create_scratch_folder(spark, "display")
    with restored_folder_stream(spark, data_dir) as records:
        run_live_display(
            records, f"{folder}/table", f"{folder}/checkpoint", trigger=UNTIL_DRAINED
        )
    change_feed = BatchTable(spark, f"{folder}/table").changes()
    return change_feed.select("batch_id", *_WINDOW_COLUMNS, *PROFILE_METRICS)


def _show_late_readings(readings: DataFrame) -> None:
    (losses,) = losses_by_lateness(
        readings, [PROFILE_WINDOWS.lateness // MINUTE], DAY
    ).collect()
    show_figures("readings against the lateness limit", losses.asDict())


def _urgency_order() -> list[Column]:
    is_suspected = col("clinical_profile") == ARRHYTHMIA_SUSPECTED
    newest_first = desc("window_start")
    return [is_suspected.desc(), newest_first, desc("total_alerts"), asc("patient_id")]
