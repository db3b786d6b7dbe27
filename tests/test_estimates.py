"""Compare approximate distinct counts with exact counts."""

import pytest

from pulseloom.plans.population.estimates import (
    EXACT_ACTIVE_SENDERS_SQL,
    approx_active_patients,
)
from tests.support import make_reading, run_sql, write_data_dir


@pytest.fixture(params=["sample", "odd rows", "many senders"])
def data_dir(request, sample_data, odd_data, tmp_path):
    if request.param == "many senders":
        rows = [
            make_reading(n, 60 + n % 70, "rest", f"p{n}", f"d{n // 3}")
            for n in range(90_000)
        ]
        return write_data_dir(tmp_path, readings=rows)
    return odd_data if request.param == "odd rows" else str(sample_data / "sf0.01")


def test_active_sender_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(data_dir, EXACT_ACTIVE_SENDERS_SQL)
    rows = approx_active_patients(spark, data_dir).collect()
    estimated = {row[:3]: row[3:] for row in rows}
    assert len(rows) == len(exact)
    for row in exact:
        for estimate, exact_count in zip(estimated[row[:3]], row[3:], strict=True):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )
