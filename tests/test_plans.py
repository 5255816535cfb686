"""Physical plans: one shuffle per monitor, pruned scans, no Python evaluation."""

import os
import re

import pytest

from accessflow.functions import wire
from accessflow.operators import monitors, records
from accessflow.plans import jobs
from accessflow.sources import topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def typed(spark, sf0001):
    return records.parse_records(spark.read.parquet(os.path.join(sf0001, "log_messages.parquet")))


@pytest.mark.parametrize(
    "build",
    [monitors.client_bursts, monitors.host_error_bursts, monitors.country_successes, monitors.host_latency],
)
def test_monitor_has_one_shuffle_and_no_python(typed, build):
    text = plan_text(build(typed))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_the_value(typed):
    text = plan_text(monitors.client_bursts(typed))
    assert "ReadSchema: struct<value:binary>" in text


@pytest.mark.parametrize("job", [jobs.host_latency, jobs.client_sessions, jobs.country_successes_filled, jobs.page_usage])
def test_topic_is_parsed_once(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert text.count("FileScan") == text.count(f"StructField({wire.MALFORMED},") == 1


def test_kafka_options():
    opts = topic.kafka_writer_options("broker:9092", "alerts.client-bursts")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "alerts.client-bursts"}


def test_service_arguments():
    from accessflow.streaming import service

    args = service.parse_args(
        ["--bootstrap-servers", "b:9092", "--checkpoints", "/c", "--archive", "/a", "--watermark-seconds", "60"]
    )
    assert args.topic == "weblog.access" and args.watermark_seconds == 60
