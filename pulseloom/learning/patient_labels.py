"""Predict clinician-assigned patient labels."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)
from pyspark.util import inheritable_thread_target

from pulseloom.functions.validation import is_plausible_rate
from pulseloom.learning.modelling import (
    SEED,
    Predictions,
    feature_vector,
    fit_without_summary,
)
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ACTIVITIES, ALERTS, REST
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize

PATIENT_LABELS = ("typical", "sporty", "slow_pulse", "fast_at_rest")


def predict_patient_labels(
    readings: DataFrame, patients: DataFrame, n_folds: int = 5
) -> Predictions:
    """Predict a label for every enrolled patient with valid readings.

    Patients are split into folds by id, and each fold is scored by a random forest trained on the
    other folds. A patient's own label cannot leak into their prediction, so mismatches are worth
    reviewing and the reported `accuracy` is out-of-fold.
    """
    labels = array(*map(lit, PATIENT_LABELS))
    label_index = nullif(array_position(labels, col("profile_label")), lit(0)) - 1
    features_df = materialize(
        _build_patient_features(readings, patients), "patient-features"
    )
    examples_df = features_df.select(
        "patient_id",
        "profile_label",
        label_index.alias("label"),
        feature_vector(features_df.drop("patient_id", "profile_label").columns).alias(
            "features"
        ),
        pmod(xxhash64("patient_id"), lit(n_folds)).alias("fold"),
    )

    def predict_fold(fold: int) -> DataFrame:
        test_df = examples_df.filter(col("fold") == fold)
        train_df = examples_df.filter((col("fold") != fold) & col("label").isNotNull())
        if train_df.isEmpty():
            scored_df = test_df.withColumn("prediction", lit(0))
        else:
            classifier = RandomForestClassifier(numTrees=40, maxDepth=5, seed=SEED)
            scored_df = fit_without_summary(classifier, train_df).transform(test_df)
        predicted_label = labels[col("prediction").cast("int")].alias("predicted_label")
        return scored_df.select("patient_id", "profile_label", predicted_label)

    with ThreadPoolExecutor(n_folds) as pool:
        fold_dfs = pool.map(
            inheritable_thread_target(readings.sparkSession)(predict_fold),
            range(n_folds),
        )
    predictions_df = materialize(
        reduce(DataFrame.unionByName, fold_dfs), "patient-labels"
    )
    metrics_df = predictions_df.filter(col("profile_label").isin(*PATIENT_LABELS)).agg(
        count("*").alias("labelled_patients"),
        avg((col("profile_label") == col("predicted_label")).cast("int")).alias(
            "accuracy"
        ),
    )
    return Predictions(predictions_df, metrics_df.first().asDict())


def learn_patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and clinician-assigned labels of enrolled patients."""
    readings = read_table(spark, data_dir, "readings")
    patients = read_table(spark, data_dir, "patients")
    return predict_patient_labels(readings, patients).reported("patient labels")


def _build_patient_features(readings: DataFrame, patients: DataFrame) -> DataFrame:
    heart_rate = col("heart_rate")
    activity = col("activity")
    indicators = {f"{name}_share": activity == name for name in ACTIVITIES}
    indicators |= {f"{name}_share": col("alert_type") == name for name in ALERTS}
    patient_stats_df = (
        valid_readings(readings)
        .groupBy("patient_id")
        .agg(
            avg(heart_rate).alias("mean_rate"),
            avg(when(activity == REST, heart_rate)).alias("rest_rate"),
            *(
                avg(indicator.cast("int")).alias(name)
                for name, indicator in indicators.items()
            ),
        )
    )
    # The measured resting rate and the enrolment base rate fall back to each other when null.
    base_rate = when(is_plausible_rate(col("base_rate")), col("base_rate"))
    return patients.join(patient_stats_df, "patient_id").select(
        "patient_id",
        "profile_label",
        coalesce("rest_rate", base_rate, "mean_rate").alias("rest_rate"),
        coalesce(base_rate, "rest_rate", "mean_rate").alias("base_rate"),
        "mean_rate",
        *indicators,
        *(
            (col("usual_activity") == name).alias(f"usually_{name}")
            for name in ACTIVITIES
        ),
    )
