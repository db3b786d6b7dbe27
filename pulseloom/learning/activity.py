"""Imputation of the activity field, which determines whether a high heart rate is critical."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from pulseloom.functions.times import (
    event_time,
    floor_div,
    parse_iso_timestamp,
    utc_hour_of_day,
)
from pulseloom.functions.validation import (
    is_plausible_rate,
    is_valid_reading,
    clamp_heart_rate,
)
from pulseloom.learning.modelling import (
    SEED,
    Predictions,
    feature_vector,
    last_landing_day,
)
from pulseloom.operators.evaluation import cached, with_column_once
from pulseloom.operators.joins import join_lookup
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ACTIVITIES, MAX_HEART_RATE
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize

_FEATURES = ["adjusted_rate", "hour"]
_DEFAULT_HOUR = 12
_COLUMNS = ("patient_id", "device_id", "timestamp_text", "heart_rate", "activity")


def predict_activities(readings_df: DataFrame) -> Predictions:
    """Predict activity from the hour of day and the heart rate adjusted for the patient's baseline.

    A decision tree is trained with balanced class weights on the valid readings that landed
    before the last landing day. It scores that day's valid readings (`row_role` test) and all
    plausible readings with a missing or unknown activity (`row_role` fill). The evaluation
    metric is per-activity recall on the test readings.
    """
    is_held_out = col("landed_at") >= last_landing_day(readings_df)
    history_df = materialize(
        valid_readings(readings_df.filter(~is_held_out))
        .withColumn("hour", utc_hour_of_day("event_time"))
        .groupBy("patient_id", "activity", "heart_rate", "hour")
        .agg(count("*").alias("readings")),
        "activity-history",
    )
    offsets_df = _compute_patient_offsets(history_df)

    def with_adjusted_rate(df: DataFrame) -> DataFrame:
        rate = clamp_heart_rate(col("heart_rate") - zeroifnull("level"))
        return join_lookup(df, offsets_df, ["patient_id"], "left").withColumn(
            "adjusted_rate", rate
        )

    timestamp_text = col("timestamp_text")
    is_labeled = coalesce(col("activity").isin(*ACTIVITIES), lit(False))
    role = when(~is_labeled, "fill").when(
        is_valid_reading(parse_iso_timestamp(timestamp_text)), "test"
    )
    candidates_df = readings_df.filter(
        is_plausible_rate(col("heart_rate")) & (is_held_out | ~is_labeled)
    )
    hour = coalesce(utc_hour_of_day(event_time(timestamp_text)), lit(_DEFAULT_HOUR))
    inference_df = with_adjusted_rate(
        with_column_once(candidates_df, "row_role", role)
        .dropna(subset="row_role")
        .withColumn("hour", hour)
    )
    # The prediction lookup has a fixed 6,024 rows, so it is safe to broadcast.
    scored_df = inference_df.join(
        broadcast(_build_prediction_lookup(with_adjusted_rate(history_df))), _FEATURES
    )
    predictions_df = materialize(
        scored_df.select(*_COLUMNS, "row_role", "predicted_activity"), "activity"
    )
    recall_df = (
        predictions_df.filter(col("row_role") == "test")
        .groupBy("activity")
        .agg(avg((col("activity") == col("predicted_activity")).cast("int")))
    )
    return Predictions(predictions_df, dict(sorted(recall_df.take(len(ACTIVITIES)))))


def infer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict activity for unlabeled readings and for the held-out last day."""
    return predict_activities(read_table(spark, data_dir, "readings")).reported(
        "activity"
    )


def _compute_patient_offsets(history_df: DataFrame) -> DataFrame:
    """Compute each patient's mean heart-rate offset from the per-activity population means."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("readings")) / F.sum("readings")

    # One row per activity, so it is safe to broadcast.
    activity_means_df = history_df.groupBy("activity").agg(
        weighted_mean(col("heart_rate")).alias("usual_rate")
    )
    return (
        history_df.join(broadcast(activity_means_df), "activity")
        .groupBy("patient_id")
        .agg(
            F.round(weighted_mean(col("heart_rate") - col("usual_rate")))
            .cast("int")
            .alias("level")
        )
    )


def _build_prediction_lookup(history_df: DataFrame) -> DataFrame:
    """Train the model and precompute `predicted_activity` for every adjusted rate and hour."""
    activities = array(*map(lit, ACTIVITIES))
    grid_id = col("id")
    grid_df = history_df.sparkSession.range(
        (MAX_HEART_RATE + 1) * 24, numPartitions=1
    ).select(
        floor_div(grid_id, 24).alias("adjusted_rate"), (grid_id % 24).alias("hour")
    )
    # Aggregate identical examples into one weighted row to keep the training set size bounded.
    counts_df = history_df.groupBy("activity", *_FEATURES).agg(
        F.sum("readings").alias("readings")
    )
    weight = col("readings") / F.sum("readings").over(Window.partitionBy("activity"))
    train_df = counts_df.select(
        (array_position(activities, col("activity")) - 1).alias("label"),
        feature_vector(_FEATURES).alias("features"),
        weight.alias("weight"),
    )
    with cached(train_df):
        if train_df.isEmpty():
            scored_df = grid_df.withColumn("prediction", lit(0))
        else:
            tree = DecisionTreeClassifier(
                weightCol="weight", maxDepth=6, maxBins=256, seed=SEED
            )
            features_df = grid_df.withColumn("features", feature_vector(_FEATURES))
            scored_df = tree.fit(train_df).transform(features_df)
    predicted_activity = activities[col("prediction").cast("int")]
    return scored_df.select(*_FEATURES, predicted_activity.alias("predicted_activity"))
