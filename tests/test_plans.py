"""Tests for physical plan properties that determine whether queries scale."""

import re

import pytest

from pulseloom.catalog import QUERIES
from pulseloom.operators.posts import enriched_payload, route_posts
from pulseloom.operators.readings import valid_alerts
from pulseloom.sources.tables import read_parquet, read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_routing_parses_each_post_once_without_shuffle(spark, odd_data, capsys):
    posts = read_parquet(spark, f"{odd_data}/device_posts.parquet", "device_posts")
    alerts = route_posts(posts).filter("route = 'alerts' AND ingest_node = 'n1'")
    plan = get_query_plan(alerts.select(enriched_payload()), capsys)
    assert plan.count("allowSingleQuotes") == 1
    assert count_plan_nodes(plan, "Exchange") == 0
    assert "EqualTo(ingest_node,n1)" in plan


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_read_table_does_not_shuffle_at_any_scale(spark, sample_data, capsys, size):
    posts = read_table(spark, str(sample_data / size), "device_posts")
    assert count_plan_nodes(get_query_plan(posts, capsys), "Exchange") == 0


def test_validity_filters_are_pushed_down_and_timestamps_parsed_once(
    spark, odd_data, capsys
):
    alerts = valid_alerts(read_table(spark, odd_data, "readings")).select("event_time")
    plan = get_query_plan(alerts, capsys)
    assert (
        "Not(EqualTo(alert_type,normal))" in plan
        and "GreaterThanOrEqual(heart_rate,30)" in plan
    )
    assert plan.count("RLIKE") == 1
    assert "file_name" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sudden_rate_jumps",
        "exertion_recovery",
        "critical_alert_context",
        "minute_series",
    ],
)
def test_timelines_are_never_partitioned_by_patient_alone(
    spark, odd_data, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_data), capsys)
    partitionings = re.findall("hashpartitioning(.*)", plan)
    shuffle_keys = [set(re.findall(r"(\w+)#", keys)) for keys in partitionings]
    assert shuffle_keys and all(
        keys - {"patient_id", "device_id"} for keys in shuffle_keys
    )
    assert (
        count_plan_nodes(plan, "Scan") == 1
        and "Join" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("name", ["daily_triage_ranking", "current_patient_board"])
def test_rank_limits_apply_before_shuffle(spark, odd_data, capsys, name):
    assert (
        count_plan_nodes(
            get_query_plan(QUERIES[name](spark, odd_data), capsys), "WindowGroupLimit"
        )
        == 2
    )
