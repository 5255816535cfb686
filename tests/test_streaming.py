"""Streaming monitors and archiver on small hand-made topics (all values made up)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from accessflow.operators import archive, monitors, records
from accessflow.plans import streams, workspace
from accessflow.sources import topic
from accessflow.streaming import archive as stream_archive
from accessflow.streaming import monitors as stream_monitors
from oracle import assert_same
from messages import SCHEMA, T, record

SPEC = stream_monitors.MONITORS["client_bursts"]


def publish(spark, folder, batch, start_offset, client="A", seconds=0):
    rows = [
        (None, bytearray(record(client_ip=client, ts=str(T + seconds))), "weblog.access", 0,
         start_offset + i, dt.datetime.fromtimestamp(T + seconds + i / 1000, tz=dt.timezone.utc))
        for i in range(batch)
    ]
    topic.publish_file_topic(spark.createDataFrame(rows, SCHEMA), folder)


def run_once(spark, source, results, checkpoint, watermark_s=None):
    messages = topic.read_file_topic_stream(spark, source, max_files_per_trigger=1)
    q = stream_monitors.start_monitor(messages, SPEC, results, checkpoint, watermark_s=watermark_s)
    stream_monitors.run_to_completion(q)


def batch_counts(spark, results, batch_id):
    path = os.path.join(results, f"batch_id={batch_id}")
    if not os.path.exists(path):
        return []
    return sorted(
        r.c for r in spark.read.parquet(path)
        .select(F.get_json_object(F.col("value").cast("string"), "$.count").alias("c")).collect()
    )


def test_update_mode_late_data_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results, ckpt = (os.path.join(root, x) for x in ("topic", "results", "ckpt"))
    os.makedirs(source)
    publish(spark, source, 10, 0)
    run_once(spark, source, results, ckpt)
    publish(spark, source, 1, 10)
    run_once(spark, source, results, ckpt)
    publish(spark, source, 1, 11, client="B", seconds=600)
    run_once(spark, source, results, ckpt)
    publish(spark, source, 1, 12)  # late row for client A
    run_once(spark, source, results, ckpt)
    published = stream_monitors.read_result_folder(spark, results)
    last = stream_monitors.last_updates(published, SPEC).collect()
    assert len(last) == 20 and {r.request_count for r in last} == {12}
    assert batch_counts(spark, results, 0) == []
    assert batch_counts(spark, results, 1) == ["11"] * 20
    publish(spark, source, 1, 13)  # after a restart from the checkpoint
    run_once(spark, source, results, ckpt)
    last = stream_monitors.last_updates(stream_monitors.read_result_folder(spark, results), SPEC)
    assert {r.request_count for r in last.collect()} == {13}


def test_watermark_drops_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results, ckpt = (os.path.join(root, x) for x in ("topic", "results", "ckpt"))
    os.makedirs(source)
    publish(spark, source, 11, 0)
    publish(spark, source, 1, 11, client="B", seconds=600)
    publish(spark, source, 1, 12, client="B", seconds=601)
    publish(spark, source, 1, 13)  # late for A: dropped
    run_once(spark, source, results, ckpt, watermark_s=60)
    last = stream_monitors.last_updates(stream_monitors.read_result_folder(spark, results), SPEC)
    rows = last.collect()
    assert len(rows) == 20 and {r.request_count for r in rows} == {11}


def test_stream_with_restarts_equals_batch(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results, ckpt = (os.path.join(root, x) for x in ("topic", "results", "ckpt"))
    streams.replay_topic(spark, sf0001, source, segments=4)

    def start():
        messages = topic.read_file_topic_stream(spark, source, max_files_per_trigger=1)
        return stream_monitors.start_monitor(messages, SPEC, results, ckpt)

    streams.run_with_restarts(start)
    got = stream_monitors.last_updates(stream_monitors.read_result_folder(spark, results), SPEC)
    want = monitors.client_bursts(records.parse_records(spark.read.parquet(f"{sf0001}/log_messages.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archiver_replay_adds_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "topic")
    folder = os.path.join(root, "archive")
    streams.replay_topic(spark, sf0001, source, segments=3)
    for ckpt in ("c1", "c2"):
        messages = topic.read_file_topic_stream(spark, source, max_files_per_trigger=1)
        stream_monitors.run_to_completion(
            stream_archive.start_archiver(messages, folder, os.path.join(root, ckpt))
        )
    stored = stream_archive.read_archive_folder(spark, folder)
    want = archive.archive_documents(spark.read.parquet(f"{sf0001}/log_messages.parquet"))
    assert stored.count() == stored.select("doc_id").distinct().count() == want.count()


def test_quarantine_stream_equals_batch(spark, sf0001):
    got = streams.quarantine_stream(spark, sf0001)
    want = records.quarantine_records(spark.read.parquet(f"{sf0001}/log_messages.parquet"))
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(cols)).count() == 0


def test_final_minutes_are_published_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results = os.path.join(root, "topic"), os.path.join(root, "results")
    streams.replay_topic(spark, sf0001, source, segments=4)
    messages = topic.read_file_topic_stream(spark, source, max_files_per_trigger=1)
    spec = stream_monitors.MONITORS["host_latency"]
    query = stream_monitors.start_monitor(messages, spec, results, os.path.join(root, "ckpt"), watermark_s=60)
    stream_monitors.run_to_completion(query)
    published = stream_monitors.read_result_folder(spark, results)
    assert published.count() == stream_monitors.last_updates(published, spec).count() > 0


def test_a_handover_publishes_only_what_remaining_messages_change(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = assert_same(streams.consumer_handover(spark, base), streams.CONSUMER_HANDOVER_SQL, base)
    messages = spark.read.parquet(f"{base}/log_messages.parquet")
    results, documents = monitors.all_results(records.parse_records(messages)), archive.archive_documents(messages)
    assert 0 < rows < results.count() + documents.count()


def test_a_single_segment_is_worked_on_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "topic")
    rows = [(None, None, "weblog.access", p, o, dt.datetime.fromtimestamp(T)) for p in range(4) for o in range(0, 9000, 100)]
    topic.publish_file_topic(spark.createDataFrame(rows, SCHEMA), source)
    tasks = []
    messages = topic.spread_over_cores(topic.read_file_topic_stream(spark, source))

    def count_tasks(batch, _):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    query = messages.writeStream.foreachBatch(count_tasks).trigger(availableNow=True)
    stream_monitors.run_to_completion(query.option("checkpointLocation", os.path.join(root, "ckpt")).start())
    assert len(tasks) == 1 and tasks[0] > 1


def test_jobs_keep_their_state_on_disk(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results, ckpt = (os.path.join(root, x) for x in ("topic", "results", "ckpt"))
    publish(spark, source, 11, 0)
    before = spark.conf.get(key)
    with workspace.state_on_disk(spark):
        run_once(spark, source, results, ckpt)
    publish(spark, source, 1, 11)
    run_once(spark, source, results, ckpt)  # a restart goes on with the store of its checkpoint
    assert spark.conf.get(key) == before
    with open(os.path.join(ckpt, "offsets", "1")) as offsets:
        assert "RocksDB" in offsets.read()
    last = stream_monitors.last_updates(stream_monitors.read_result_folder(spark, results), SPEC)
    assert {r.request_count for r in last.collect()} == {12}


def test_windows_share_state_and_only_changed_ones_are_published(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, results, ckpt = (os.path.join(root, x) for x in ("topic", "results", "ckpt"))
    publish(spark, source, 11, 0)
    messages = topic.read_file_topic_stream(spark, source)
    query = stream_monitors.start_monitor(messages, SPEC, results, ckpt)
    stream_monitors.run_to_completion(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert batch_counts(spark, results, 0) == ["11"] * 20
    publish(spark, source, 1, 11, seconds=15)
    run_once(spark, source, results, ckpt)
    assert batch_counts(spark, results, 1) == ["12"] * 5  # not the 15 windows that end before it


def test_segments_are_streamed_in_order(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "topic")
    # Made-up values; the first segment has the largest and is finished last.
    rows = [
        (None, bytearray(os.urandom(2_000_000 if i < 10 else 1)), "weblog.access", 0, i, dt.datetime.fromtimestamp(T + i))
        for i in range(80)
    ]
    topic.publish_file_topic(spark.createDataFrame(rows, SCHEMA), source, 8)
    firsts = []
    query = topic.read_file_topic_stream(spark, source, 1).writeStream.foreachBatch(
        lambda batch, _: firsts.append(batch.agg(F.min("offset")).first()[0])
    )
    stream_monitors.run_to_completion(
        query.option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start()
    )
    assert len(firsts) > 1 and firsts == sorted(firsts)


def test_a_micro_batch_of_a_large_topic_has_a_segment_for_every_core(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    rows = [(None, None, "weblog.access", 0, i, dt.datetime.fromtimestamp(T + i)) for i in range(4000)]
    cores = spark.sparkContext.defaultParallelism
    spark.createDataFrame(rows, SCHEMA).repartition(4 * cores).write.parquet(os.path.join(root, "log_messages.parquet"))
    segments = []
    query = streams._replayed(spark, root, os.path.join(root, "run"))().writeStream.foreachBatch(
        lambda batch, _: segments.append(batch.select(F.input_file_name()).distinct().count())
    )
    stream_monitors.run_to_completion(
        query.option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start()
    )
    assert len(segments) >= streams.SEGMENTS - 1 and segments[0] == cores
