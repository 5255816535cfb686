"""Writers replace their own output, so a rerun leaves the same tables."""

import os
import tempfile

from accessflow.operators import changelog
from accessflow.plans import jobs, outputs
from accessflow.sources import tables


def test_writers_are_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="outputs-test-")
    messages = tables.log_messages(spark, sf0001)
    lines = tables.landed_lines(spark, sf0001)
    latest = changelog.changelog_latest(tables.result_messages(spark, sf0001))
    paths = {name: os.path.join(root, name) for name in ("quarantine", "typed", "rejected", "latest")}
    for _ in range(2):
        outputs.write_quarantine(messages, paths["quarantine"])
        outputs.write_landed_ingest(lines, paths["typed"], paths["rejected"])
        outputs.write_changelog_latest(latest, paths["latest"])
    assert spark.read.parquet(paths["quarantine"]).count() == jobs.quarantine_records(spark, sf0001).count()
    assert spark.read.parquet(paths["typed"]).count() == jobs.landed_files_ingest(spark, sf0001).count()
    assert spark.read.parquet(paths["rejected"]).count() == jobs.landed_bad_lines(spark, sf0001).count()
    assert spark.read.parquet(paths["latest"]).count() == latest.count()


def test_archive_load_writes_every_message_to_one_of_two_tables(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="archive-load-test-")
    monkeypatch.setattr(jobs.workspace, "job_folder", lambda spark, job, base_dir: os.path.join(root, job))
    returned = {tuple(r) for r in jobs.raw_archive_load(spark, sf001).collect()}
    written = spark.read.parquet(os.path.join(root, "raw_archive_load", "archive")).select("doc_id", "doc").collect()
    assert len(written) == len(returned) and {tuple(r) for r in written} == returned
    position = ["topic", "partition", "offset"]
    refused = spark.read.parquet(os.path.join(root, "raw_archive_load", "quarantine")).select(position).distinct().count()
    assert refused > 0
    assert refused + len(returned) == tables.log_messages(spark, sf001).select(position).distinct().count()
