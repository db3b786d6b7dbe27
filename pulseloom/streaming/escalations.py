"""Escalation detection: a low heart-rate alert followed shortly by a critically high one."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import TRIGGER_INTERVAL
from pulseloom.functions.times import to_micros, micros_between, period_start
from pulseloom.operators.readings import valid_readings
from pulseloom.operators.slices import assign_time_slices, slice_window
from pulseloom.schema import CRITICAL_ALERT, LOW_ALERT
from pulseloom.sinks.snapshots import TimeRangeColumns, get_hour_ranges
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import stream_table
from pulseloom.streaming.runtime import run_to_completion, start_stream, table_sink


def start_escalation_watch(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    lookback: timedelta = timedelta(minutes=5),
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of critical alerts that closely follow a low alert for the same patient.

    Each critical alert is matched with the latest low alert at most `lookback` before it.

    A stream-stream join would pair every critical alert with every recent low alert. Instead,
    alerts are stored in a state table in the checkpoint folder, compacted into hourly partitions.
    Each batch recomputes the matches in the time slices it affects and reads only the partitions
    they need, so out-of-order and arbitrarily late alerts are handled.
    """
    spark = records.sparkSession
    alert_readings = valid_readings(
        records.filter(col("alert_type").isin(LOW_ALERT, CRITICAL_ALERT))
    )
    is_low = (col("alert_type") == LOW_ALERT).alias("is_low")
    alerts = alert_readings.select("patient_id", "event_time", is_low, "heart_rate")

    def ensure_table(
        path: str, df: DataFrame, key: list[str], time_col: str
    ) -> BatchTable:
        return BatchTable.ensure(
            spark, path, df.schema, key, TimeRangeColumns(time_col, time_col)
        )

    def assign_slices(df: DataFrame) -> DataFrame:
        sliced_df = assign_time_slices(df, behind=lookback, width=lookback)
        return sliced_df.filter(col("is_own") | col("is_low"))

    state_table = ensure_table(
        f"{checkpoint}/alerts", alerts, alerts.columns, "event_time"
    )
    matches = _match_escalations(assign_slices(alerts), lookback)
    output_table = ensure_table(
        table, matches, ["patient_id", "critical_time"], "critical_time"
    )
    write_state = table_sink(
        state_table,
        lambda batch_df, batch_id: state_table.commit(batch_df.distinct(), batch_id),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_state(batch_df, batch_id)
        changed_slices = (
            assign_slices(state_table.changes([batch_id]))
            .select("patient_id", "slice")
            .distinct()
        )
        time_bounds = (
            period_start(col("slice") + offset, lookback) for offset in (-1, 1)
        )
        candidates = assign_slices(
            state_table.read(during=get_hour_ranges(changed_slices, *time_bounds))
        )
        output_table.commit(
            _match_escalations(
                candidates.join(changed_slices, changed_slices.columns, "left_semi"),
                lookback,
            ),
            batch_id,
        )

    return start_stream(
        alerts, table_sink(output_table, process_batch), checkpoint, trigger, "append"
    )


def stream_low_to_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return each critical alert within five minutes after a low alert."""
    return run_to_completion(
        start_escalation_watch, stream_table(spark, data_dir, "readings")
    ).read()


def _match_escalations(sliced_alerts: DataFrame, lookback: timedelta) -> DataFrame:
    # The max of this struct is the latest low alert, with ties broken by the lowest heart rate.
    low_alert = struct("event_time", (-col("heart_rate")).alias("depth"))
    preceding_window = slice_window(["patient_id"]).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_alerts.withColumn(
            "low", F.max(when(col("is_low"), low_alert)).over(preceding_window)
        )
        .filter(~col("is_low"))
        .filter(micros_between("low.event_time", "event_time") <= to_micros(lookback))
        .groupBy("patient_id", "slice", col("event_time").alias("critical_time"))
        .agg(
            F.max("heart_rate").alias("critical_rate"),
            F.max("low.event_time").alias("low_time"),
            F.min(-col("low.depth")).alias("low_rate"),
        )
        .drop("slice")
    )
