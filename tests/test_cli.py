"""End-to-end CLI tests that chain commands as an operator would. The truncated post is synthetic."""

import os
import re
import signal
import uuid
from threading import Event, Thread

import pytest

from pulseloom.catalog import QUERIES
from pulseloom.cli import build_parser, main, options
from pulseloom.sinks.tables import BatchTable
from tests.support import payload, read_visible_lines, wait_until

pytestmark = pytest.mark.usefixtures("few_partitions")

FOLDER_ARGS = "--input @posts --records @records --quarantine @bad --alert-log @log --checkpoint @c"


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Run a command in the test Spark session and return its stdout; `@` expands to `tmp_path/`."""
    monkeypatch.setattr(options, "build_session", lambda **_: spark)
    handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    (tmp_path / "posts").mkdir()
    bodies = [payload(0, 45), payload(30, 100), payload(60, 130), '{"cut']
    (tmp_path / "posts" / "1.txt").write_text("\n".join(bodies))

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    yield run_command
    for signum, handler in handlers.items():
        signal.signal(signum, handler)


def test_pipeline_from_raw_posts_to_archive_and_reports(run, spark, tmp_path):
    run(f"ingest {FOLDER_ARGS} --drain --high-limit 100")
    assert [
        len(read_visible_lines(tmp_path / name)) for name in ("records", "bad", "log")
    ] == [3, 1, 3]

    assert "wrote 3 lines" in run("compact-files --input @records --target @large")
    run("archive --input @records --table @readings.parquet")
    assert "ARRHYTHMIA SUSPECTED" in run("query patient_clinical_profile --data @")
    assert (
        run("relabel --input @readings.parquet --target @relabelled").count("p1") == 1
    )

    window_args = "--window 1m --slide 1m --since 2026-05-29T10:01"
    run(f"backfill --input @readings.parquet --table @w {window_args}")
    run("show --table @w --view backfill --output @export")
    exported = spark.read.parquet(f"{tmp_path}/export").collect()
    assert [row.max_heart_rate for row in exported] == [130]

    daily_command = "daily-summary --input @readings.parquet --table @days --before"
    assert run(f"{daily_command} 2000-01-01") == ""
    assert "loaded" in run(f"{daily_command} 2999-01-01")
    assert "2026-05-29" in run("show --table @days --view daily-summary")


def test_audit_commands_read_ingestion_output(run, spark, tmp_path):
    def run_report(command, *columns):
        name = uuid.uuid4().hex
        run(f"{command} --output @{name}")
        return sorted(
            spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect()
        )

    (tmp_path / "posts" / "2.txt").write_text(f"{payload(90, 44)}\n{payload(95, 44)}")
    run(f"ingest {FOLDER_ARGS} --drain")
    assert run_report("audit --input @records", "record_count", "alert_count") == [
        (5, 4)
    ]
    assert run_report("audit --input @records --report savings", "file_reduction") == [
        (0.8,)
    ]
    digest = run_report("alerts --input @log", "alert_status", "entry_count")
    assert digest == [("critical_alert", 1), ("low_alert", 3)]
    assert run_report("alerts --input @log --missing-from @records", "lost_count") == []
    assert run_report("alerts --input @log --missing-from @bad", "lost_count") == [
        (1,),
        (1,),
        (2,),
    ]
    run("archive --input @records --table @archive")
    assert run_report("reconcile --input @records --archive @archive", "status") == [
        ("archived",)
    ]


def test_streaming_commands_print_and_persist_results(run, spark, tmp_path):
    output = run(
        "monitor --input @posts --root @ --window 1m --slide 1m --ratio-limit 1 --drain"
    )
    assert output.count("PHYSIOLOGICAL EXERTION") == 2

    expected_counts = {
        "profiles --slide 5m": 1,
        "summary": 1,
        "closed-windows --window 1m --slide 1m --lateness 0s": 1,
        "changelog": 1,
        "latest-vitals": 1,
        "episodes": 2,
        "escalations": 1,
    }
    for i, (command, count) in enumerate(expected_counts.items()):
        run(f"{command} --input @records --table @t{i} --checkpoint @c{i} --drain")
        assert BatchTable(spark, f"{tmp_path}/t{i}").read().count() == count, command
    run("compact-table --table @t0")
    assert "ARRHYTHMIA SUSPECTED" in run("show --table @t0")


def test_streaming_command_logs_progress_and_stops_gracefully_on_sigint(run, caplog):
    def interrupt():
        try:
            wait_until(lambda: "held in state" in caplog.text)
        finally:
            if not finished.is_set():
                os.kill(os.getpid(), signal.SIGINT)

    finished = Event()
    Thread(target=interrupt, daemon=True).start()
    try:
        run("monitor --input @posts --root @ --flush-interval 200ms --trigger 200ms")
    finally:
        finished.set()
    assert "4 received, 1 rejected, 2 routed_alert, 1 routed_normal" in caplog.text


def test_device_post_commands_write_output(run, spark, tmp_path, odd_data):
    run(f"ingest-split {FOLDER_ARGS} --drain --no-critical-rule")
    assert "high_alert" in "".join(read_visible_lines(tmp_path / "records" / "alerts"))

    input_args = f"--input {odd_data}/device_posts.parquet --parquet --drain"
    commands = [
        "counters",
        "measurements",
        f"deviations --patients {odd_data}/patients.parquet",
    ]
    for i, command in enumerate([*commands, "silence"]):
        run(f"{command} {input_args} --table @t{i} --checkpoint @c{i}")
        assert not BatchTable(spark, f"{tmp_path}/t{i}").read().isEmpty(), command
    assert "last_seen_at" in run("show --table @t3 --view silence")


def test_tracing_and_recovery_commands(run, spark, tmp_path, odd_data):
    input_args = f"--input {odd_data}/device_posts.parquet"
    output_args = "--records @records --alert-log @log"
    run(
        f"ingest {input_args} {output_args} --quarantine @bad --checkpoint @c --parquet --post-ids --drain"
    )
    run("archive --input @records --table @archive --post-ids")
    trace_output = run(
        f"trace {input_args} {output_args} --quarantine @bad --archive @archive"
    )
    assert "unaccounted_posts 0, lost_alerts 0, unarchived_files 0" in trace_output

    ingested = len(read_visible_lines(tmp_path / "records"))
    run(
        f"recover --input @bad {output_args} --quarantine @hopeless --checkpoint @c2 --drain"
    )
    recovered = len(read_visible_lines(tmp_path / "records")) - ingested
    assert (
        recovered > 0 and run("inspect --input @records").count("batch_0000000000") == 2
    )

    run(
        "resume --input @records --archive @archive --table @summary --checkpoint @c3 --drain"
    )
    summary = BatchTable(spark, f"{tmp_path}/summary").read()
    assert summary.groupBy().sum("archive_records", "live_records").first() == (
        ingested,
        recovered,
    )
    assert "ahead" in run(
        f"repair-clocks --input {odd_data}/readings.parquet --target @repaired"
    )


def test_model_prints_quality_metrics_without_logging(spark, sample_data, capsys):
    QUERIES["forecast_next_minute"](spark, str(sample_data / "sf0.001"))
    assert re.search(
        r"^next-minute forecast: \w+ \d", capsys.readouterr().out, re.MULTILINE
    )


def test_all_queries_are_listed_and_documented(run, request):
    listed = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert list(listed) == list(QUERIES)
    docs = (request.config.rootpath / "docs" / "queries.md").read_text()
    assert (
        dict(re.findall(r"^\| \[`(\w+)`.* \| (.*) \|$", docs, re.MULTILINE)) == listed
    )


@pytest.mark.parametrize("wrong", ["--trigger 15", "--trigger 1.5s", "--conf no-value"])
def test_rejects_malformed_options(wrong):
    with pytest.raises(SystemExit):
        build_parser().parse_args(f"summary --input in --checkpoint c {wrong}".split())
