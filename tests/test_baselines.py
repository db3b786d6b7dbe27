"""Tests for the sigma-clipped resting baseline against an exact-arithmetic reference."""

import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from pulseloom.operators.readings import valid_readings
from pulseloom.plans.clinical.baselines import robust_resting_baseline
from pulseloom.sources.tables import read_table
from tests.support import assert_same_rows, make_reading, write_data_dir

RESTING_RATES = {
    "single": [70],
    "constant": [64] * 30,
    "exactly three deviations out": [69, 71] + [70] * 17,
    "just beyond": [69, 71] + [70] * 18,
    "each spike hides the next": [60] * 20 + [61, 63, 68, 82, 125, 250],
}


def clip(rates: list[int]) -> tuple:
    retained, iterations = list(map(Fraction, rates)), 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [rate for rate in retained if (rate - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        float(statistics.mean(retained)),
        stddev,
        len(retained),
        len(rates) - len(retained),
        iterations,
    )


def test_sigma_clipping_uses_strict_threshold_and_iterates_to_convergence(
    spark, tmp_path
):
    rows = [
        make_reading(0, rate, patient=name)
        for name, rates in RESTING_RATES.items()
        for rate in rates
    ]
    ignored_rows = [
        make_reading(activity="sleeping"),
        make_reading(rate=251),
        make_reading(patient=None),
    ]
    expected = {name: clip(rates) for name, rates in RESTING_RATES.items()}
    assert [iterations for *_, iterations in expected.values()] == [0, 0, 0, 1, 6]
    assert_same_rows(
        robust_resting_baseline(
            spark, write_data_dir(tmp_path, readings=rows + ignored_rows)
        ),
        [(name, *values) for name, values in expected.items()],
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_baselines_match_reference_on_full_tables(spark, sample_data, odd_data, is_odd):
    data_dir = odd_data if is_odd else str(sample_data / "sf0.01")
    rates_by_patient = defaultdict(list)
    for row in valid_readings(read_table(spark, data_dir, "readings")).collect():
        if row.activity == "rest":
            rates_by_patient[row.patient_id].append(row.heart_rate)
    expected = [(patient, *clip(rates)) for patient, rates in rates_by_patient.items()]
    assert_same_rows(robust_resting_baseline(spark, data_dir), expected)
