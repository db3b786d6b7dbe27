"""Forecasting a patient's mean heart rate one minute ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lead, lit, sqrt, when

from pulseloom.functions.times import MINUTE, shift_timestamp
from pulseloom.functions.validation import clamp_heart_rate
from pulseloom.learning.minutes import patient_minute_window, aggregate_patient_minutes
from pulseloom.learning.modelling import Predictions, feature_vector, last_landing_day
from pulseloom.schema import ACTIVITIES
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize


def forecast_rates(readings_df: DataFrame) -> Predictions:
    """Forecast each minute of the last landing day that directly follows an observed minute.

    A ridge regression, trained on data before that day, predicts the change from the previous
    minute. The evaluation metrics compare `model_rmse` with `repeat_rmse`, the error of a naive
    baseline that predicts no change.
    """
    window_spec = patient_minute_window()
    has_next_minute = lead("minute").over(window_spec) == col("minute") + 1
    examples_df = materialize(
        aggregate_patient_minutes(readings_df)
        .withColumn(
            "actual_rate", when(has_next_minute, lead("mean_rate").over(window_spec))
        )
        .dropna(subset="actual_rate")
        .select(
            "patient_id",
            shift_timestamp("minute_start", MINUTE).alias("minute_start"),
            col("mean_rate").alias("previous_rate"),
            "actual_rate",
            feature_vector(_mean_reversion_features()).alias("features"),
        ),
        "forecast",
    )
    is_held_out = col("minute_start") >= last_landing_day(readings_df)
    previous = col("previous_rate")
    actual = col("actual_rate")
    train_df = examples_df.filter(~is_held_out).withColumn("label", actual - previous)
    test_df = examples_df.filter(is_held_out)
    if train_df.filter(col("label") != 0).isEmpty():
        scored_df = test_df.withColumn("prediction", lit(0.0))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=0.05)
            .fit(train_df)
            .transform(test_df)
        )

    forecast = clamp_heart_rate(previous + col("prediction")).alias("predicted_rate")
    predictions_df = scored_df.select(
        "patient_id", "minute_start", previous, actual, forecast
    )
    metrics_df = predictions_df.agg(
        count("*").alias("minutes"),
        sqrt(avg((col("predicted_rate") - actual) ** 2)).alias("model_rmse"),
        sqrt(avg((previous - actual) ** 2)).alias("repeat_rmse"),
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted, actual and previous heart rates for the last day's minutes."""
    return forecast_rates(read_table(spark, data_dir, "readings")).reported(
        "next-minute forecast"
    )


def _mean_reversion_features() -> list[Column]:
    """Build features from the latest and baseline rates' offsets from this minute's mean."""
    mean = col("mean_rate")
    activity_flags = [col("last_activity") == name for name in ACTIVITIES]
    activity_baseline = coalesce(
        *(
            when(flag, col(f"usual_{name}"))
            for name, flag in zip(ACTIVITIES, activity_flags)
        )
    )
    deltas = [
        col("last_rate") - mean,
        activity_baseline - mean,
        col("usual_rate") - mean,
    ]
    # A shared patient ID mixes several wearers' readings, so it gets separate coefficients.
    is_shared = col("is_shared")
    return [
        *(when(~is_shared, delta) for delta in deltas),
        *(when(is_shared, delta) for delta in deltas),
        *(flag & ~is_shared for flag in activity_flags),
    ]
