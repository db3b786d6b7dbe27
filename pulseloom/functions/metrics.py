"""Heart-rate statistics and clinical profile classification.

Statistics are computed in two steps. Readings are first aggregated into *totals*: integer partial
aggregates that can be merged in any order without precision loss. Means, standard deviations and
profiles are then derived from the totals, so streaming, backfill and incremental results are
bit-identical.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from pulseloom.config import RATIO_LIMIT
from pulseloom.schema import (
    ARRHYTHMIA_SUSPECTED,
    CRITICAL_ALERT,
    HIGH_ALERT,
    LOW_ALERT,
    PHYSIOLOGICAL_EXERTION,
    STABLE,
)

ALERT_COUNTS = {
    "low_alerts": LOW_ALERT,
    "high_alerts": HIGH_ALERT,
    "critical_alerts": CRITICAL_ALERT,
}

# Metric columns for the running patient summary and the windowed profile.
SUMMARY_METRICS = (
    "average_heart_rate",
    "min_heart_rate",
    "max_heart_rate",
    "total_readings",
    *ALERT_COUNTS,
)
PROFILE_METRICS = (
    "average_heart_rate",
    "sdhr",
    "total_readings",
    "total_alerts",
    "clinical_profile",
)

# Unvalidated rates span the whole 32-bit range, where three squares overflow a bigint. The high and
# low bits of the squares are summed separately, which is much faster than summing decimals.
_LOW_BITS = 31
_ADDITIVE_COLUMNS = (
    "total_readings",
    "rate_count",
    "rate_sum",
    "squares_high",
    "squares_low",
)


def alert_count_aggs() -> list[Column]:
    """Return a count aggregate for each `alert_type` other than normal."""
    return [
        count_if(col("alert_type") == label).alias(name)
        for name, label in ALERT_COUNTS.items()
    ]


def reading_total_aggs() -> list[Column]:
    """Return aggregates that reduce readings to totals. Spark prunes any that are unused."""
    rate = col("heart_rate").cast("bigint")
    square = rate * rate
    return [
        count("patient_id").alias("total_readings"),
        count(rate).alias("rate_count"),
        F.sum(rate).alias("rate_sum"),
        F.sum(shiftright(square, _LOW_BITS)).alias("squares_high"),
        F.sum(square.bitwiseAND(2**_LOW_BITS - 1)).alias("squares_low"),
        *alert_count_aggs(),
        *rate_range_aggs(),
    ]


def single_reading_totals() -> list[Column]:
    """Project a single reading to the totals schema so it can be merged with stored totals."""

    def indicator(condition: Column) -> Column:
        return condition.eqNullSafe(True).cast("bigint")

    rate = col("heart_rate").cast("bigint")
    square = rate * rate
    return [
        indicator(col("patient_id").isNotNull()).alias("total_readings"),
        indicator(rate.isNotNull()).alias("rate_count"),
        rate.alias("rate_sum"),
        shiftright(square, _LOW_BITS).alias("squares_high"),
        square.bitwiseAND(2**_LOW_BITS - 1).alias("squares_low"),
        *(
            indicator(col("alert_type") == label).alias(name)
            for name, label in ALERT_COUNTS.items()
        ),
        col("heart_rate").alias("min_heart_rate"),
        col("heart_rate").alias("max_heart_rate"),
    ]


def merged_total_aggs() -> list[Column]:
    """Return aggregates that merge partial totals."""
    return [
        *sum_columns((*_ADDITIVE_COLUMNS, *ALERT_COUNTS)),
        *merged_rate_range_aggs(),
    ]


def rate_range_aggs() -> list[Column]:
    """Return aggregates for the minimum and maximum heart rate."""
    return [
        F.min("heart_rate").alias("min_heart_rate"),
        F.max("heart_rate").alias("max_heart_rate"),
    ]


def merged_rate_range_aggs() -> list[Column]:
    """Return aggregates that merge partial results of `rate_range_aggs`."""
    return [
        F.min("min_heart_rate").alias("min_heart_rate"),
        F.max("max_heart_rate").alias("max_heart_rate"),
    ]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, or return 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def rest_alert_ratio(resting_alerts: Column, total_alerts: Column) -> Column:
    """Return the ratio of resting alerts to total alerts, or 0 if there are no alerts."""
    return coalesce(try_divide(resting_alerts, total_alerts), lit(0.0))


def clinical_profile(
    resting_alerts: Column, total_alerts: Column, ratio_limit: float = RATIO_LIMIT
) -> Column:
    """Classify as suspected arrhythmia or exertion by resting alert ratio; stable if no alerts."""
    ratio = try_divide(resting_alerts, total_alerts)
    return (
        when(ratio > ratio_limit, ARRHYTHMIA_SUSPECTED)
        .when(total_alerts > 0, PHYSIOLOGICAL_EXERTION)
        .otherwise(STABLE)
    )


def with_metrics(totals_df: DataFrame, ratio_limit: float = RATIO_LIMIT) -> DataFrame:
    """Add derived statistics and the clinical profile to a DataFrame of totals.

    `sdhr` is the sample standard deviation of the heart rate, not beat-to-beat variability.
    Low and critical alerts count as resting alerts regardless of the reported activity.
    """
    resting_alerts = col("low_alerts") + col("critical_alerts")
    total_alerts = resting_alerts + col("high_alerts")
    return totals_df.withColumns(
        {
            "average_heart_rate": try_divide("rate_sum", "rate_count"),
            "sdhr": _sample_stddev(),
            "total_alerts": total_alerts,
            "resting_alerts": resting_alerts,
            "rest_alert_ratio": rest_alert_ratio(resting_alerts, total_alerts),
            "clinical_profile": clinical_profile(
                resting_alerts, total_alerts, ratio_limit
            ),
        }
    )


def _sample_stddev() -> Column:
    def variance_numerator(data_type: str) -> Column:
        n, total, high, low = (
            col(name).cast(data_type) for name in _ADDITIVE_COLUMNS[1:]
        )
        return (n * (high * 2**_LOW_BITS + low) - total * total).cast("double")

    n = col("rate_count").cast("double")
    fits_in_double = (col("squares_high") == 0) & (n * col("squares_low") < 2.0**53)
    numerator = when(fits_in_double, variance_numerator("double")).otherwise(
        variance_numerator("decimal(19, 0)")
    )
    return when(n > 1, sqrt(numerator / (n * (n - 1))))
