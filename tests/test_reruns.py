"""Jobs that write tables find their earlier output when they run again."""

import os
from collections import Counter

import pytest

from accessflow.plans import jobs, workspace


@pytest.mark.parametrize(
    "name",
    [
        "typed_log_table",
        "raw_archive_load",
        "landed_files_to_topic",
        "history_recompute",
        "archive_merge",
        "changelog_latest",
        "quarantine_records",
        "landed_bad_lines",
        "client_burst_payloads",
    ],
)
def test_a_rerun_leaves_the_same_rows(spark, sf0001, name):
    job = getattr(jobs, name)
    first = Counter(job(spark, sf0001).collect())
    folder = workspace.job_folder(spark, name, sf0001)
    assert os.listdir(folder)
    assert Counter(job(spark, sf0001).collect()) == first


def test_published_files_are_skipped(spark, sf0001):
    jobs.landed_files_to_topic(spark, sf0001)
    topic = os.path.join(workspace.job_folder(spark, "landed_files_to_topic", sf0001), "topic")
    published = spark.read.parquet(topic).count()
    jobs.landed_files_to_topic(spark, sf0001)
    assert spark.read.parquet(topic).count() == published > 0
