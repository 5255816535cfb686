"""Streaming jobs over the input topic, run to completion on what is available.

Each job replays ``log_messages`` into a folder-backed topic (several
segments, so the stream sees several micro-batches), runs the streaming
query with ``availableNow`` from a checkpoint in the shared folder, and
returns what the query published: for monitors, the last update per
(window, key).  In production the same ``start_*`` functions take a Kafka
stream and run continuously.
"""

from __future__ import annotations

import functools
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import archive, records
from accessflow.plans import workspace
from accessflow.sources import tables, topic
from accessflow.streaming import archive as stream_archive
from accessflow.streaming import monitors as stream_monitors
from accessflow.streaming.supervision import supervise

# Parts a replay is cut into at least, so that streams run several micro-batches.
SEGMENTS = 6

# The archiver's folder beside those of the monitors.
ARCHIVER = "raw_archive"

# Names under which the consumers commit their offsets.
CONSUMER_GROUPS = {
    "client_bursts": "burst-monitor",
    "host_error_bursts": "error-burst-monitor",
    "country_successes": "success-counter",
    "host_latency": "latency-monitor",
    ARCHIVER: "raw-archiver",
}


def sized_to_topic(job):
    """Run a streaming job with its state on disk, in partitions sized to the input topic."""

    @functools.wraps(job)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        splits = tables.split_count(tables.read_table(spark, base_dir, "log_messages"))
        with workspace.state_partitions_for(spark, splits), workspace.state_on_disk(spark):
            return job(spark, base_dir)

    return run


def replay_topic(spark: SparkSession, base_dir: str, folder: str, segments: int = SEGMENTS) -> None:
    """Publish the input topic's messages to a folder-backed topic.

    Writes at least one segment per input split, so a large topic is written
    by as many tasks as it is read with.
    """
    messages = tables.log_messages(spark, base_dir)
    topic.publish_file_topic(messages, folder, max(segments, tables.split_count(messages) or 1))


def _replayed(spark: SparkSession, base_dir: str, run: str) -> Callable[[], DataFrame]:
    """Replay the topic into the run's folder; each call gives a new stream over it.

    A micro-batch has a segment for every core to read, as far as the topic
    has that many splits; the messages of a smaller one are dealt to the cores.
    """
    source = os.path.join(run, "topic")
    cores = spark.sparkContext.defaultParallelism
    splits = tables.split_count(tables.log_messages(spark, base_dir)) or 1
    at_once = min(splits, cores)
    replay_topic(spark, base_dir, source, at_once * max(SEGMENTS, -(-splits // at_once)))

    def read() -> DataFrame:
        messages = topic.read_file_topic_stream(spark, source, max_files_per_trigger=at_once)
        return messages if at_once == cores else topic.spread_over_cores(messages)

    return read


def _monitor_stream(
    spark: SparkSession, base_dir: str, name: str, watermark_s: int | None = None
) -> DataFrame:
    """Run one monitor over the replayed topic; the last published update of each result."""
    spec = stream_monitors.MONITORS[name]
    run = workspace.run_folder(spark, f"{name}_stream")
    results = os.path.join(run, "results")
    messages = _replayed(spark, base_dir, run)()
    stream_monitors.run_to_completion(
        stream_monitors.start_monitor(
            messages, spec, results, os.path.join(run, "checkpoint"), watermark_s=watermark_s
        )
    )
    return stream_monitors.last_updates(stream_monitors.read_result_folder(spark, results), spec)


@sized_to_topic
def client_bursts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client burst monitor as a stream; the last published update per window and client."""
    return _monitor_stream(spark, base_dir, "client_bursts")


@sized_to_topic
def host_error_bursts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host error-burst monitor as a stream; the last update per window and host."""
    return _monitor_stream(spark, base_dir, "host_error_bursts")


@sized_to_topic
def country_successes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-country success counts as a stream; the last update per minute and country."""
    return _monitor_stream(spark, base_dir, "country_successes")


@sized_to_topic
def host_latency_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host mean latency as a stream; the last update per minute and host."""
    return _monitor_stream(spark, base_dir, "host_latency")


def run_with_restarts(start, max_runs: int = 50, poll_s: float = 0.2) -> int:
    """Run an ``availableNow`` query, stopping it after each new micro-batch and restarting.

    ``start`` starts the query from the same checkpoint each time.  A stop
    can land inside a batch; the checkpoint makes the restart redo it.
    Returns the number of starts.
    """
    for runs in range(1, max_runs + 1):
        query = start()
        first = None
        while query.isActive:
            progress = query.lastProgress
            if progress is not None:
                if first is None:
                    first = progress["batchId"]
                elif progress["batchId"] > first:
                    break
            time.sleep(poll_s)
        finished = not query.isActive
        query.stop()
        error = query.exception()
        if error is not None:
            raise error
        if finished:
            return runs
    query = start()
    stream_monitors.run_to_completion(query)
    return max_runs + 1


@sized_to_topic
def client_bursts_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client burst monitor stopped and restarted from its checkpoint between micro-batches."""
    spec = stream_monitors.MONITORS["client_bursts"]
    run = workspace.run_folder(spark, "client_bursts_restart")
    read = _replayed(spark, base_dir, run)
    results = os.path.join(run, "results")
    checkpoint = os.path.join(run, "checkpoint")

    def start():
        return stream_monitors.start_monitor(read(), spec, results, checkpoint)

    run_with_restarts(start)
    published = stream_monitors.read_result_folder(spark, results)
    return stream_monitors.last_updates(published, spec)


@sized_to_topic
def client_bursts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client bursts with a 60 s watermark: each window emitted once when final."""
    return _monitor_stream(spark, base_dir, "client_bursts", watermark_s=60)


@sized_to_topic
def host_latency_final_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host minute means emitted once when the minute closes under a 60 s watermark."""
    return _monitor_stream(spark, base_dir, "host_latency", watermark_s=60)


@sized_to_topic
def raw_archive_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archiver as a stream, stopped and restarted, then the input replayed under a new checkpoint."""
    run = workspace.run_folder(spark, "raw_archive_stream")
    read = _replayed(spark, base_dir, run)
    archive_folder = os.path.join(run, "archive")
    checkpoint = os.path.join(run, "checkpoint")

    quarantine = os.path.join(run, "quarantine")

    def start():
        return stream_archive.start_archiver(read(), archive_folder, checkpoint, True, quarantine)

    run_with_restarts(start)
    stream_monitors.run_to_completion(
        stream_archive.start_archiver(read(), archive_folder, os.path.join(run, "checkpoint-replay"))
    )
    return stream_archive.read_archive_folder(spark, archive_folder).select("doc_id", "doc")


@sized_to_topic
def stream_dedup_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stream with repeated deliveries of a topic position removed across batches."""
    run = workspace.run_folder(spark, "stream_dedup_messages")
    read = _replayed(spark, base_dir, run)
    out = os.path.join(run, "typed")
    stream_monitors.run_to_completion(
        stream_archive.start_dedup(read(), out, os.path.join(run, "checkpoint"))
    )
    return spark.read.parquet(out)


def _run_service(
    spark: SparkSession, base_dir: str, job: str, resume: dict[str, DataFrame] | None = None
) -> str:
    """Run the monitors and the archiver side by side over the replayed topic; returns their folder.

    Whichever fails is started again from its checkpoint.  ``resume`` has the
    committed offsets of the consumers that they take over.
    """
    run = workspace.run_folder(spark, job)
    read = _replayed(spark, base_dir, run)
    checkpoints = os.path.join(run, "checkpoints")
    starts = stream_monitors.monitor_starts(read, run, checkpoints, available_now=True, resume=resume)

    def start_archiver():
        messages = read()
        if resume:
            messages = messages.join(resume[ARCHIVER], ["topic", "partition"], "left").where(archive.unprocessed())
        return stream_archive.start_archiver(
            messages, os.path.join(run, ARCHIVER), os.path.join(checkpoints, ARCHIVER)
        )

    starts[ARCHIVER] = start_archiver
    supervise(starts, until_done=True, poll_s=0.2, give_up_after=10)
    return run


@sized_to_topic
def monitor_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four monitors and the raw archiver as independent consumers of one topic.

    Returns one row per consumer: its name, the micro-batches it ran and the
    rows it published (result updates, or documents for the archiver).
    """
    run = _run_service(spark, base_dir, "monitor_fanout")
    outputs = [
        spark.read.parquet(os.path.join(run, name))
        .agg(F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("consumer"), "batches", "rows")
        for name in (*stream_monitors.MONITORS, ARCHIVER)
    ]
    return functools.reduce(DataFrame.unionByName, outputs)


@sized_to_topic
def monitor_service_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the monitors and the archiver have published after running as one service that restarts them.

    Returns consumer, window_start, key_value and measure: of each monitor the
    latest result per window and key, as its messages tell it, and of the
    archiver (raw_archive_load) every document, with neither window nor measure.
    """
    return _service_results(spark, _run_service(spark, base_dir, "monitor_service_recovery"))


@sized_to_topic
def consumer_handover(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the consumers publish when they take over an earlier deployment's at its committed offsets.

    Columns as in ``monitor_service_recovery``.  Earlier messages count in the
    windows, but a result is published only if one of the remaining messages
    is in it, and only remaining messages are archived.
    """
    commits = tables.offset_commits(spark, base_dir)
    resume = {
        consumer: workspace.materialize(
            archive.latest_commits(commits, group).select("topic", "partition", "next_offset")
        )
        for consumer, group in CONSUMER_GROUPS.items()
    }
    return _service_results(spark, _run_service(spark, base_dir, "consumer_handover", resume))


def _service_results(spark: SparkSession, run: str) -> DataFrame:
    results = []
    for name, spec in stream_monitors.MONITORS.items():
        published = stream_monitors.read_result_folder(spark, os.path.join(run, name))
        results.append(
            stream_monitors.last_updates(published, spec).select(
                F.lit(name).alias("consumer"),
                "window_start",
                F.col(spec.key).alias("key_value"),
                F.col(spec.measure).cast("double").alias("measure"),
            )
        )
    documents = stream_archive.archived_documents(spark, os.path.join(run, ARCHIVER)).select(
        F.lit("raw_archive_load").alias("consumer"), F.col("doc_id").alias("key_value")
    )
    return functools.reduce(DataFrame.unionByName, results).unionByName(documents, allowMissingColumns=True)


@sized_to_topic
def quarantine_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable topic messages streamed into the quarantine table with their reason."""
    run = workspace.run_folder(spark, "quarantine_stream")
    read = _replayed(spark, base_dir, run)
    out = os.path.join(run, "quarantine")
    stream_monitors.run_to_completion(
        stream_archive.start_quarantine(read(), out, os.path.join(run, "checkpoint"))
    )
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for the handover: batch results that hold an unprocessed message.
def _handover_sql(consumer: str, key: str, start: str, measure: str, where: str, having: str) -> str:
    return f"""
SELECT '{consumer}' AS consumer, to_timestamp({start}) AS window_start, {key} AS key_value, {measure} AS measure
FROM typed_log l LEFT JOIN latest c ON c.group_id = '{CONSUMER_GROUPS[consumer]}' AND c.topic = l.topic
  AND c."partition" = l."partition", range(30) r(i)
WHERE {where}
GROUP BY ALL HAVING {having} AND bool_or("offset" >= coalesce(next_offset, 0))
UNION ALL"""


CONSUMER_HANDOVER_SQL = (
    records.TYPED_LOG_CTE_SQL
    + """, latest AS (
  SELECT group_id, topic, "partition", first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
  FROM offset_commits GROUP BY ALL)"""
    + _handover_sql("client_bursts", "client_ip", "event_sec - i", "count(*)::DOUBLE", "i < 20", "count(*) > 10")
    + _handover_sql(
        "host_error_bursts", "host", "event_sec - i", "count(*)::DOUBLE", "status BETWEEN 400 AND 499", "count(*) > 15"
    )
    + _handover_sql(
        "country_successes", "country", "event_sec // 60 * 60", "count(*)::DOUBLE",
        "i = 0 AND status BETWEEN 200 AND 299", "TRUE",
    )
    + _handover_sql("host_latency", "host", "event_sec // 60 * 60", "avg(request_time::DOUBLE)", "i = 0", "TRUE")
    + """
SELECT 'raw_archive_load', NULL, topic || '+' || "partition" || '+' || "offset", NULL
FROM (SELECT DISTINCT m.topic, m."partition", m."offset" FROM _doc m LEFT JOIN latest c
  ON c.group_id = 'raw-archiver' AND c.topic = m.topic AND c."partition" = m."partition"
  WHERE m._j IS NOT NULL AND m."offset" >= coalesce(next_offset, 0))
"""
)
