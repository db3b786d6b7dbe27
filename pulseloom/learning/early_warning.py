"""Risk scoring for a critical alert within a patient's next five minutes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, log, sqrt, when

from pulseloom.functions.times import MINUTE, shift_timestamp
from pulseloom.learning.minutes import patient_minute_window, aggregate_patient_minutes
from pulseloom.learning.modelling import (
    Predictions,
    feature_vector,
    fit_without_summary,
    last_landing_day,
)
from pulseloom.schema import ACTIVITIES, REST
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize

# Smoothing prior for patients with little history: one critical minute per this many minutes.
_PRIOR_MINUTES = 30


def score_critical_risk(
    readings_df: DataFrame, horizon_minutes: int = 5
) -> Predictions:
    """Score each minute of the last landing day that has readings but no critical alert.

    A logistic regression is trained on minutes whose entire horizon precedes that day. The
    evaluation metric is `area_under_roc` on the scored minutes, null unless both classes occur.
    """
    horizon_window = patient_minute_window().rangeBetween(1, horizon_minutes)
    examples_df = materialize(
        aggregate_patient_minutes(readings_df)
        .withColumn(
            "critical_follows", count_if("is_critical").over(horizon_window) > 0
        )
        .filter(~col("is_critical"))
        .select(
            "patient_id",
            "minute_start",
            "critical_follows",
            _smoothed_critical_share().alias("critical_share"),
            feature_vector(_risk_features()).alias("features"),
        ),
        "early-warning",
    ).withColumn("label", col("critical_follows").cast("double"))

    cutoff = last_landing_day(readings_df)
    train_df = examples_df.filter(
        shift_timestamp("minute_start", (horizon_minutes + 1) * MINUTE) <= cutoff
    )
    test_df = examples_df.filter(col("minute_start") >= cutoff)
    if _has_both_classes(train_df):
        model = fit_without_summary(
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4), train_df
        )
        risk = vector_to_array("probability")[1]
        scored_df = model.transform(test_df).withColumn("risk_score", risk)
    else:
        scored_df = test_df.withColumn("risk_score", col("critical_share"))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", numBins=0)
    auc = evaluator.evaluate(scored_df) if _has_both_classes(test_df) else None
    predictions_df = scored_df.select(
        "patient_id", "minute_start", "critical_follows", "risk_score"
    )
    return Predictions(predictions_df, {"area_under_roc": auc})


def critical_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk scores and actual outcomes for the last day's non-critical minutes."""
    return score_critical_risk(read_table(spark, data_dir, "readings")).reported(
        "early warning"
    )


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])


def _smoothed_critical_share() -> Column:
    return (col("critical_minutes") + 1) / (col("minutes_seen") + _PRIOR_MINUTES)


def _risk_features() -> list[Column]:
    activity_flags = {name: col("last_activity") == name for name in ACTIVITIES}
    return [
        col("last_rate"),
        col("max_rate"),
        col("last_rate") - col("mean_rate"),
        when(activity_flags[REST], col("last_rate") - col(f"usual_{REST}")),
        coalesce(f"usual_{REST}", "usual_rate"),
        log(_smoothed_critical_share()),
        1 / sqrt(col("minute") - col("last_critical_minute") + 1),
        col("is_shared"),
        col("shared_share"),
        *activity_flags.values(),
    ]
