"""Backtest alternative alert rules against the archive."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from pulseloom.config import CURRENT_RULES, EARLIER_RULES, AlertRules
from pulseloom.functions.alerts import classify_reading
from pulseloom.functions.metrics import clinical_profile
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ARRHYTHMIA_SUSPECTED, REST
from pulseloom.sources.tables import read_table

RULE_VERSIONS = {
    "current_label": CURRENT_RULES,
    "earlier_label": EARLIER_RULES,
    "earlier_plain_label": replace(EARLIER_RULES, critical_at_rest=False),
}
LOW_LIMITS = (40, 45, 50, 55)
HIGH_LIMITS = (100, 110, 120, 130)


def compare_rules(
    readings: DataFrame, versions: Mapping[str, AlertRules] = RULE_VERSIONS
) -> DataFrame:
    """Count readings and patients per label combination, with one label column per rule set."""
    labels = [
        classify_reading(col("heart_rate"), col("activity"), rules).alias(name)
        for name, rules in versions.items()
    ]
    return readings.groupBy(*labels).agg(
        count("*").alias("reading_count"),
        count_distinct("patient_id").alias("patient_count"),
    )


def rule_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and earlier alert rules, with counts of affected readings and patients."""
    return compare_rules(read_table(spark, data_dir, "readings"))


def sweep_thresholds(
    readings: DataFrame,
    low_limits: Sequence[int] = LOW_LIMITS,
    high_limits: Sequence[int] = HIGH_LIMITS,
) -> DataFrame:
    """Count alerts, alerted patients and suspected arrhythmia patients for each threshold pair.

    Low and high readings are counted per threshold rather than per pair, which avoids row fan-out.
    """
    rate = col("heart_rate")
    at_rest = col("activity") == REST
    counts_by_patient = (
        valid_readings(readings)
        .groupBy("patient_id")
        .agg(
            *(count_if(rate < limit).alias(f"low_{limit}") for limit in low_limits),
            *(
                count_if((rate >= limit) & ~at_rest).alias(f"high_{limit}")
                for limit in high_limits
            ),
            *(
                count_if((rate >= limit) & at_rest).alias(f"critical_{limit}")
                for limit in high_limits
            ),
        )
    )

    def build_metrics(low_limit: int, high_limit: int) -> Column:
        low = col(f"low_{low_limit}")
        high = col(f"high_{high_limit}")
        critical = col(f"critical_{high_limit}")
        total_alerts = low + high + critical
        is_suspected = (
            clinical_profile(low + critical, total_alerts) == ARRHYTHMIA_SUSPECTED
        )
        return struct(
            lit(low_limit).alias("low_limit"),
            lit(high_limit).alias("high_limit"),
            zeroifnull(F.sum(low)).alias("low_alerts"),
            zeroifnull(F.sum(high)).alias("high_alerts"),
            zeroifnull(F.sum(critical)).alias("critical_alerts"),
            count_if(total_alerts > 0).alias("alerted_patients"),
            count_if(is_suspected).alias("suspected_patients"),
        )

    metrics = [build_metrics(*limits) for limits in product(low_limits, high_limits)]
    return counts_by_patient.agg(array(*metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how alert volume would change under different low and high thresholds."""
    return sweep_thresholds(read_table(spark, data_dir, "readings"))
