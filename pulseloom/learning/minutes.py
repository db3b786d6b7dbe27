"""Point-in-time features per patient and minute, using only data up to the end of that minute."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from pulseloom.functions.times import MINUTE, to_micros, period_index, period_start
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ACTIVITIES, CRITICAL_ALERT, MAX_HEART_RATE


def patient_minute_window() -> WindowSpec:
    """Return a per-patient window ordered by minute, with at most 1,440 rows per patient-day."""
    return Window.partitionBy("patient_id").orderBy("minute")


def aggregate_patient_minutes(readings_df: DataFrame) -> DataFrame:
    """Aggregate valid readings into one row per patient and minute.

    Per-minute columns: `mean_rate`, `max_rate`, `last_rate`, `last_activity`, `is_critical` and
    `is_shared` (multiple devices reported). Cumulative columns, including the current minute:
    `usual_rate`, `usual_<activity>`, `minutes_seen`, `critical_minutes`, `last_critical_minute`
    and `shared_share`.
    """
    rate = col("heart_rate")
    activity = col("activity")
    activities = array(*map(lit, ACTIVITIES))
    activity_index = array_position(activities, activity) - 1
    # Pack time, rate and activity into one sort key to select the last reading deterministically.
    offset = pmod(unix_micros("event_time"), lit(to_micros(MINUTE)))
    sort_key = (offset * (MAX_HEART_RATE + 1) + rate) * len(ACTIVITIES) + activity_index
    device_hash = xxhash64("device_id")
    minutes_df = (
        valid_readings(readings_df)
        .groupBy("patient_id", period_index("event_time", MINUTE).alias("minute"))
        .agg(
            avg(rate).alias("mean_rate"),
            F.max(rate).alias("max_rate"),
            max_by(rate, sort_key).alias("last_rate"),
            activities[max_by(activity_index, sort_key)].alias("last_activity"),
            bool_or(col("alert_type") == CRITICAL_ALERT).alias("is_critical"),
            (F.min(device_hash) != F.max(device_hash)).alias("is_shared"),
            *(
                avg(when(activity == name, rate)).alias(f"mean_{name}")
                for name in ACTIVITIES
            ),
        )
    )

    def cumulative(agg_expr: Column) -> Column:
        return agg_expr.over(
            patient_minute_window().rowsBetween(Window.unboundedPreceding, 0)
        )

    return minutes_df.withColumns(
        {
            "minute_start": period_start(col("minute"), MINUTE),
            "usual_rate": cumulative(avg("mean_rate")),
            **{f"usual_{name}": cumulative(avg(f"mean_{name}")) for name in ACTIVITIES},
            "minutes_seen": cumulative(count("*")),
            "critical_minutes": cumulative(count_if("is_critical")),
            "last_critical_minute": cumulative(
                F.max(when(col("is_critical"), col("minute")))
            ),
            "shared_share": cumulative(avg(col("is_shared").cast("int"))),
        }
    )
