"""Dashboard metrics that tolerate a small, known approximation error.

Sketches are used only where they reduce cost. Partial aggregation is so effective for rates and
alert counts that exact values cost no more than estimates would.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pulseloom.functions.times import DAY, HOUR, floor_div, truncate_timestamp, utc_day
from pulseloom.operators.percentiles import histogram, value_at_rank, with_ranks
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ALERTS, CRITICAL_ALERT
from pulseloom.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# DuckDB query for the exact counts that `estimate_active_senders` approximates.
EXACT_ACTIVE_SENDERS_SQL = """
SELECT
    CASE grouping(hour, day) WHEN 1 THEN 'hour' WHEN 2 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour, day) AS period_start,
    count(*) AS reading_count,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT device_id) AS devices,
    count(DISTINCT patient_id) FILTER (alert_type = 'critical_alert') AS critical_patients
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 1 HOUR, make_timestamp(epoch_us(landed_at))) AS hour,
        time_bucket(INTERVAL 1 DAY, hour) AS day
    FROM readings
)
GROUP BY GROUPING SETS ((hour), (day), ())
"""


def rate_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute nearest-rank heart rate percentiles per activity, by landing day and overall."""
    keys = ["activity", "landed_day"]
    valid_df = valid_readings(readings).withColumn("landed_day", utc_day("landed_at"))
    rate_histogram = (
        histogram(valid_df, keys, "heart_rate")
        .withColumn("landed_day", explode(array("landed_day", lit(None))))
        .groupBy(*keys, "heart_rate")
        .agg(F.sum("frequency").alias("frequency"))
    )
    estimates = [
        struct(
            lit(percentile).alias("percentile_no"),
            col("total").alias("reading_count"),
            value_at_rank(
                floor_div(col("total") * percentile - 1, 100), "heart_rate"
            ).alias("rate_estimate"),
        )
        for percentile in percentiles
    ]
    return (
        with_ranks(rate_histogram, keys, "heart_rate")
        .groupBy(*keys, "total")
        .agg(array(*estimates).alias("estimates"))
        .select(*keys, inline("estimates"))
    )


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the population's heart rate distribution per activity to compare with thresholds."""
    return rate_percentiles(read_table(spark, data_dir, "readings"))


def estimate_active_senders(readings: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct patients, devices and critically alerted patients by hour, day and overall.

    Readings are aggregated once into hourly HyperLogLog sketches, which are merged for daily and
    overall counts. The standard error is `1.04 / sqrt(2 ** precision)`, 0.6 percent by default.
    """
    id_columns = {
        "patients_estimate": col("patient_id"),
        "devices_estimate": col("device_id"),
        "critical_patients_estimate": when(
            col("alert_type") == CRITICAL_ALERT, col("patient_id")
        ),
    }

    def build_sketch(ids: Column) -> Column:
        # Hash the ids first because the sketch skips empty strings, which also count as ids.
        return hll_sketch_agg(when(ids.isNotNull(), xxhash64(ids)), precision)

    hourly_sketches = readings.groupBy(
        truncate_timestamp("landed_at", HOUR).alias("hour")
    ).agg(
        count("*").alias("readings"),
        *(build_sketch(ids).alias(name) for name, ids in id_columns.items())
    )
    metrics = [
        zeroifnull(F.sum("readings")).alias("reading_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns),
    ]
    grains = {
        "hour": hourly_sketches.groupBy(col("hour").alias("period_start")),
        "day": hourly_sketches.groupBy(
            truncate_timestamp("hour", DAY).alias("period_start")
        ),
        "all": hourly_sketches.groupBy(),
    }
    rollups = [
        grouped.agg(lit(grain).alias("grain"), *metrics)
        for grain, grouped in grains.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rollups
    ).select("grain", "period_start", "reading_count", *id_columns)


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active patients, active devices and patients with critical alerts."""
    return estimate_active_senders(read_table(spark, data_dir, "readings"))


def find_alert_heavy_hitters(
    readings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find patients who account for at least `min_share` of the alerts of a given type."""
    counts = (
        readings.filter(col("patient_id").isNotNull() & col("alert_type").isin(*ALERTS))
        .groupBy("alert_type", "patient_id")
        .agg(count("*").alias("alerts_estimate"))
    )
    # One row per alert type, so the totals are safe to broadcast.
    totals = counts.groupBy("alert_type").agg(
        F.sum("alerts_estimate").alias("type_total")
    )
    return counts.join(broadcast(totals), "alert_type").filter(
        col("alerts_estimate") / col("type_total") >= min_share
    )


def approx_heavy_alerters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patients who account for a large share of each alert type."""
    return find_alert_heavy_hitters(read_table(spark, data_dir, "readings"))
