"""Test model quality on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pulseloom.learning.activity import predict_activities
from pulseloom.learning.anomalies import score_non_alert_windows
from pulseloom.learning.clusters import cluster_by_alert_mix
from pulseloom.learning.early_warning import score_critical_risk
from pulseloom.learning.forecast import forecast_rates
from pulseloom.learning.patient_labels import PATIENT_LABELS, predict_patient_labels
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ACTIVITIES
from pulseloom.sources.tables import read_table
from tests.support import assert_same_rows, at, make_df, make_reading

pytestmark = pytest.mark.usefixtures("few_partitions")

MINUTE = timedelta(minutes=1)


@pytest.fixture
def sample(spark, sample_data):
    return read_table(spark, str(sample_data / "sf0.01"), "readings")


@pytest.fixture
def odd(spark, odd_data):
    """Return the edge-case readings, truncated so that the last landing day has many rows."""
    return read_table(spark, odd_data, "readings").filter(
        col("landed_at") < at(3.5 * 86_400)
    )


def last_day(readings):
    latest = readings.agg(F.max("landed_at")).first()[0]
    return latest.replace(hour=0, minute=0, second=0, microsecond=0)


def group_by_minute(readings) -> dict[tuple, list]:
    rows_by_minute = defaultdict(list)
    for row in valid_readings(readings).collect():
        rows_by_minute[
            row.patient_id, row.event_time.replace(second=0, microsecond=0)
        ].append(row)
    return rows_by_minute


def perturb_future_readings(readings, cutoff):
    """Return valid readings, turning those at or after `cutoff` into critical alerts at rest."""
    overrides = {"heart_rate": 200, "activity": "rest", "alert_type": "critical_alert"}
    is_future = col("event_time") >= cutoff
    return valid_readings(readings).withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def checked_forecast(readings):
    rows_by_minute = group_by_minute(readings)
    means = {
        key: np.mean([row.heart_rate for row in rows])
        for key, rows in rows_by_minute.items()
    }
    cutoff = last_day(readings)
    forecast = forecast_rates(readings)
    rows = forecast.rows.collect()
    expected = [
        (patient, minute, means[patient, minute - MINUTE], mean)
        for (patient, minute), mean in means.items()
        if minute >= cutoff and (patient, minute - MINUTE) in means
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert rows and all(30 <= row.predicted_rate <= 250 for row in rows)
    rmse = np.sqrt(
        np.mean([(row.predicted_rate - row.actual_rate) ** 2 for row in rows])
    )
    assert forecast.quality["model_rmse"] == pytest.approx(rmse)
    return forecast


def test_forecast_beats_naive_baseline_without_lookahead(sample):
    forecast = checked_forecast(sample)
    assert forecast.quality["model_rmse"] <= 0.95 * forecast.quality["repeat_rmse"]

    cutoff = sorted(row.minute_start for row in forecast.rows.collect())[200]
    perturbed = forecast_rates(perturb_future_readings(sample, cutoff))
    at_or_before_cutoff = col("minute_start") <= cutoff
    assert_same_rows(
        perturbed.rows.filter(at_or_before_cutoff).drop("actual_rate"),
        forecast.rows.filter(at_or_before_cutoff).drop("actual_rate"),
    )


def checked_warning(readings):
    rows_by_minute = group_by_minute(readings)
    cutoff = last_day(readings)
    labels = {
        key: {row.alert_type for row in rows} for key, rows in rows_by_minute.items()
    }
    critical_keys = {key for key in rows_by_minute if "critical_alert" in labels[key]}
    predictions = score_critical_risk(readings)
    rows = predictions.rows.collect()
    expected = [
        (
            patient,
            minute,
            any((patient, minute + n * MINUTE) in critical_keys for n in range(1, 6)),
        )
        for patient, minute in rows_by_minute.keys() - critical_keys
        if minute >= cutoff
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert rows and all(0 <= row.risk_score <= 1 for row in rows)
    return predictions


def test_risk_score_ranks_upcoming_alerts_higher_without_lookahead(sample):
    predictions = checked_warning(sample)
    rows = predictions.rows.collect()
    positives, negatives = (
        [r.risk_score for r in rows if r.critical_follows is label]
        for label in (True, False)
    )
    auc = np.mean((np.sign(np.subtract.outer(positives, negatives)) + 1) / 2)
    assert predictions.quality["area_under_roc"] == pytest.approx(auc)
    assert auc >= 0.6

    cutoff = sorted(row.minute_start for row in rows)[200]
    perturbed = score_critical_risk(perturb_future_readings(sample, cutoff))
    before_cutoff = col("minute_start") < cutoff
    assert_same_rows(
        perturbed.rows.filter(before_cutoff).drop("critical_follows"),
        predictions.rows.filter(before_cutoff).drop("critical_follows"),
    )


def checked_activities(readings):
    columns = ["patient_id", "device_id", "timestamp_text", "heart_rate", "activity"]
    test_df = valid_readings(readings).filter(col("landed_at") >= last_day(readings))
    expected = [(*row, "test") for row in test_df.select(*columns).collect()] + [
        (*row, "fill")
        for row in readings.select(*columns).collect()
        if row.activity not in ACTIVITIES and 30 <= (row.heart_rate or 0) <= 250
    ]
    predictions = predict_activities(readings)
    assert_same_rows(predictions.rows.drop("predicted_activity"), expected)
    assert {row.predicted_activity for row in predictions.rows.collect()} <= set(
        ACTIVITIES
    )
    return predictions


def test_predicts_activities_without_leaking_test_labels(sample):
    predictions = checked_activities(sample)
    test_rows = predictions.rows.filter("row_role = 'test'").collect()
    recalls = {
        name: np.mean(
            [
                row.predicted_activity == name
                for row in test_rows
                if row.activity == name
            ]
        )
        for name in ACTIVITIES
    }
    assert predictions.quality == pytest.approx(recalls)
    assert np.mean(list(recalls.values())) >= 0.5

    is_test = (col("landed_at") >= last_day(sample)) & col("activity").isin(*ACTIVITIES)
    masked_df = sample.withColumn(
        "activity", when(is_test, "rest").otherwise(col("activity"))
    )
    perturbed = predict_activities(masked_df)
    assert_same_rows(perturbed.rows.drop("activity"), predictions.rows.drop("activity"))


@pytest.mark.parametrize(
    "checked", [checked_forecast, checked_warning, checked_activities]
)
def test_models_return_expected_rows_for_edge_case_readings(odd, checked):
    checked(odd)


@pytest.mark.parametrize(
    "checked", [checked_forecast, checked_warning, checked_activities]
)
def test_models_predict_with_single_day_of_data(spark, checked):
    checked(
        make_df(
            spark,
            "readings",
            [make_reading(0), make_reading(60, 80), make_reading(120, 130)],
        )
    )


def test_patient_label_predictions_meet_accuracy_threshold(spark, sample_data, sample):
    patients = read_table(spark, str(sample_data / "sf0.01"), "patients")
    predictions = predict_patient_labels(sample, patients)
    rows = predictions.rows.collect()
    matched_df = patients.join(valid_readings(sample), "patient_id", "left_semi")
    assert_same_rows(
        [row[:2] for row in rows], matched_df.select("patient_id", "profile_label")
    )
    labelled = [row for row in rows if row.profile_label in PATIENT_LABELS]
    accuracy = np.mean([row.profile_label == row.predicted_label for row in labelled])
    assert predictions.quality["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.65


def test_unique_patient_label_does_not_leak_into_own_prediction(spark):
    labels = {"outlier": "fast_at_rest", "unknown": None, "misspelt": "Sporty"}
    labels |= {f"p{n}": "typical" for n in range(10)}
    readings = [
        make_reading(rate=200 if name == "outlier" else 70, patient=name)
        for name in labels
    ]
    patients = [
        {"patient_id": name, "profile_label": label} for name, label in labels.items()
    ]
    predictions = predict_patient_labels(
        make_df(spark, "readings", readings), make_df(spark, "patients", patients)
    )
    assert_same_rows(
        predictions.rows, [(name, label, "typical") for name, label in labels.items()]
    )


def test_classifier_works_after_another_job_observes_metrics(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    readings = make_df(
        spark, "readings", [make_reading(patient=f"p{n}") for n in range(10)]
    )
    patients = [{"patient_id": f"p{n}", "profile_label": "typical"} for n in range(10)]
    predictions = predict_patient_labels(readings, make_df(spark, "patients", patients))
    assert_same_rows(
        predictions.rows, [(f"p{n}", "typical", "typical") for n in range(10)]
    )


def test_clusters_are_compact_and_patients_are_near_assigned_centroid(sample):
    rows = cluster_by_alert_mix(sample).collect()
    label_counts = defaultdict(Counter)
    for row in valid_readings(sample).collect():
        label_counts[row.patient_id][row.alert_type] += 1
    alert_types = ("low_alert", "high_alert", "critical_alert")
    expected = [
        (patient, *(counts[t] / counts.total() for t in alert_types))
        for patient, counts in label_counts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    points = np.array([row[1:4] for row in rows])
    cluster_ids = np.array([row[4] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    assert (assigned_distances**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rates", [[70], [70, 40], [70, 40, 130]])
def test_cluster_count_is_capped_by_distinct_alert_mixes(spark, rates):
    readings = [
        make_reading(rate=rate, patient=f"{rate}-{n}")
        for rate in rates
        for n in range(3)
    ]
    rows = cluster_by_alert_mix(make_df(spark, "readings", readings)).collect()
    assert (
        len({row[1:] for row in rows})
        == len({row.cluster_no for row in rows})
        == len(rates)
    )


def test_anomalies_are_relative_to_patient_baseline(spark):
    def make_window(index, rates, patient="calm"):
        return [
            make_reading(300 * index + 10 * n, r, patient=patient)
            for n, r in enumerate(rates)
        ]

    rows = [row for n in range(20) for row in make_window(n, [59, 60, 61, 60 + n % 3])]
    rows += [row for n in range(20) for row in make_window(n, [99, 100, 101], "brisk")]
    rows += (
        make_window(20, [99, 100, 101])
        + make_window(21, [50, 85, 50, 60])
        + make_window(22, [60, 140])
    )
    rows += make_window(0, [105], "new")
    scored = score_non_alert_windows(make_df(spark, "readings", rows)).collect()

    assert len(scored) == 43
    anomalies = {
        (row.patient_id, row.window_start): row for row in scored if row.is_unusual
    }
    assert anomalies.keys() == {("calm", at(6_000)), ("calm", at(6_300))}
    assert (
        anomalies["calm", at(6_000)].level_z > 3 > anomalies["calm", at(6_300)].level_z
    )


def test_all_non_alert_windows_have_finite_scores(odd):
    windows = defaultdict(list)
    for (patient, minute), rows in group_by_minute(odd).items():
        windows[patient, minute - minute.minute % 5 * MINUTE] += rows
    expected = [
        (*key, len(rows))
        for key, rows in windows.items()
        if all(
            row.alert_type == "normal" and 50 <= row.heart_rate < 110 for row in rows
        )
    ]
    scored = score_non_alert_windows(odd).collect()
    assert_same_rows([(*row[:2], row.reading_count) for row in scored], expected)
    assert np.isfinite([row.unusual_score for row in scored]).all()
