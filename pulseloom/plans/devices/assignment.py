"""Patient-device assignments inferred from readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from pulseloom.functions.metrics import sum_if
from pulseloom.functions.times import utc_day
from pulseloom.operators.components import find_connected_components
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.readings import timed_readings
from pulseloom.operators.runs import find_value_runs
from pulseloom.operators.slices import assign_time_slices
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize

_PATIENT_DEVICE_KEYS = ["patient_id", "device_id"]


def assignment_periods(readings: DataFrame) -> DataFrame:
    """Split each device's timeline into validity periods at every change of patient.

    The last period is open-ended. If a device reports several patients at the same timestamp,
    the lowest patient id is used.
    """
    points = (
        timed_readings(readings.dropna(subset=_PATIENT_DEVICE_KEYS))
        .groupBy("device_id", "event_time")
        .agg(F.min("patient_id").alias("patient_id"))
    )
    return find_value_runs(
        assign_time_slices(points), ["device_id"], "patient_id"
    ).select(
        "device_id",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "patient_id",
        "point_count",
    )


def device_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of patient assignments for each device."""
    return assignment_periods(read_table(spark, data_dir, "readings"))


def reconcile_roster(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Classify each enrolled or reporting patient as `monitored`, `silent` or `unknown_sender`."""
    issued_devices = patients.select(
        *_PATIENT_DEVICE_KEYS, lit(True).alias("is_issued")
    )
    is_other_device = col("device_id").isNotNull() & col("is_issued").isNull()
    # Join on patient and device so that an id shared by many devices does not become a hot key.
    sender_stats = (
        readings.dropna(subset="patient_id")
        .groupBy(*_PATIENT_DEVICE_KEYS, utc_day("landed_at").alias("day"))
        .agg(count("*").alias("readings"), F.max("landed_at").alias("landed_at"))
        .join(issued_devices, _PATIENT_DEVICE_KEYS, "left")
        .groupBy("patient_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("device_id").alias("device_count"),
            count_distinct("day").alias("active_days"),
            F.max("landed_at").alias("last_landed_at"),
            sum_if(is_other_device, "readings").alias("other_rows"),
        )
    )
    enrolled = patients.select(
        "patient_id", col("device_id").isNotNull().alias("has_device")
    )
    coverage = (
        when(col("has_device").isNull(), "unknown_sender")
        .when(col("reading_count") == 0, "silent")
        .otherwise("monitored")
    )
    return (
        enrolled.join(sender_stats, "patient_id", "full")
        .fillna(0)
        .select(
            "patient_id",
            coverage.alias("coverage"),
            "reading_count",
            "device_count",
            "active_days",
            "last_landed_at",
            when(col("has_device"), col("other_rows")).alias("other_device_rows"),
        )
    )


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster with readings to find silent or unknown patients and wrong devices."""
    return reconcile_roster(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "patients")
    )


def group_by_shared_devices(readings: DataFrame) -> DataFrame:
    """Group patients into connected components by shared device, keyed by lowest patient id."""
    edges = materialize(
        readings.select(*_PATIENT_DEVICE_KEYS).dropna().distinct(), "links"
    )
    # Link each patient only to the device's lowest patient id to avoid generating all pairs.
    anchors = edges.groupBy("device_id").agg(F.min("patient_id").alias("anchor"))
    anchor_edges = join_lookup(edges, anchors, ["device_id"])
    components = find_connected_components(anchor_edges.select("patient_id", "anchor"))
    members = (
        anchor_edges.groupBy("patient_id")
        .agg(count_if(col("anchor") == col("patient_id")).alias("anchored_devices"))
        .join(components.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .withColumn("group_id", coalesce("root", "patient_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("patient_count"),
        F.sum("anchored_devices").alias("device_count"),
    )
    return join_lookup(members, group_sizes, ["group_id"]).select(
        "patient_id", "group_id", "patient_count", "device_count"
    )


def patient_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients whose records could be misattributed because they shared devices."""
    return group_by_shared_devices(read_table(spark, data_dir, "readings"))
