"""Heart rate and alert share by patient group, activity and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping_id

from pulseloom.functions.times import utc_hour_of_day
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import NORMAL
from pulseloom.sources.tables import read_table


def population_cube(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute a cube over profile label, activity and UTC hour of day.

    `rolled_up` is the grouping id bitmask: 4, 2 and 1 mark these dimensions as aggregated. It
    distinguishes subtotal rows from rows for patients with a null label.
    """
    # Pre-aggregate to at most 96 rows per patient before the join and the 8x cube expansion.
    pre_aggregated = (
        valid_readings(readings)
        .groupBy(
            "patient_id", "activity", utc_hour_of_day("event_time").alias("hour_of_day")
        )
        .agg(
            count("*").alias("readings"),
            F.sum("heart_rate").alias("rate_sum"),
            count_if(col("alert_type") != NORMAL).alias("alerts"),
        )
    )
    dimensions = ["profile_label", "activity", "hour_of_day"]
    metrics = {
        "reading_count": F.sum("readings"),
        "patient_count": count_distinct("patient_id"),
        "average_heart_rate": F.sum("rate_sum") / F.sum("readings"),
        "alert_share": F.sum("alerts") / F.sum("readings"),
    }
    return (
        pre_aggregated.join(
            patients.select("patient_id", "profile_label"), "patient_id", "left"
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report population heart rate and alert share for every combination of dimensions."""
    return population_cube(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "patients")
    )
