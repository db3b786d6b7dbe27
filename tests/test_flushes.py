"""Check that the flush report matches the published files. The corrupt post is synthetic."""

import math

import pytest
from pulseloom.streaming.flushes import DAILY_FILE_LIMITS, publish_merged_flushes
from tests.support import at, payload, make_post, write_data_dir

pytestmark = pytest.mark.usefixtures("few_partitions")

SECONDS_PER_DAY = 86_400


def test_reports_one_flush_per_day_and_omits_days_with_only_rejects(
    spark, tmp_path, capsys
):
    first_day_bodies = [payload(5), payload(5), payload(9, patient="P1")]
    last_day_body = payload(1)
    posts = [make_post(i, body) for i, body in enumerate(first_day_bodies)]
    posts += [
        make_post(3, "{cut off", SECONDS_PER_DAY),
        make_post(4, last_day_body, 3 * SECONDS_PER_DAY),
    ]
    flushes = publish_merged_flushes(
        spark, write_data_dir(tmp_path, device_posts=posts)
    )

    record_bytes = len(f'{last_day_body},"alert_type":"normal"\n')
    assert sorted(flushes.collect()) == [
        (at(0).date(), 3, 2, at(5), at(9), 1, 3 * record_bytes, 3 * record_bytes),
        (
            at(3 * SECONDS_PER_DAY).date(),
            1,
            1,
            at(1),
            at(1),
            1,
            record_bytes,
            record_bytes,
        ),
    ]
    assert "files 2, records 4, file_reduction 0.5" in capsys.readouterr().out


def test_large_flushes_are_split_only_by_size(spark, sample_data):
    target_bytes = DAILY_FILE_LIMITS.target_bytes
    flushes = publish_merged_flushes(spark, str(sample_data / "sf0.1")).collect()
    assert max(flush.total_bytes for flush in flushes) > 2 * target_bytes
    for flush in flushes:
        max_files = (
            1
            if flush.total_bytes <= target_bytes
            else math.ceil(2 * flush.total_bytes / target_bytes)
        )
        assert (
            flush.file_count <= max_files
            and flush.largest_file_bytes <= 2 * target_bytes
        )
