"""The monitoring service with consumers that are made to fail."""

from collections import Counter

from pyspark.sql import functions as F

from accessflow.operators import archive, monitors, records
from accessflow.plans import streams
from accessflow.streaming import archive as stream_archive
from accessflow.streaming import monitors as stream_monitors
from accessflow.streaming.supervision import supervise


def failing(make_writer, batches, writes_first):
    """A ``foreachBatch`` writer factory whose writers fail once in each of the given batches."""
    left = set(batches)

    def make(*args):
        write = make_writer(*args)

        def write_or_fail(batch, batch_id):
            if writes_first:
                write(batch, batch_id)
            if batch_id in left:
                left.remove(batch_id)
                raise RuntimeError(f"failure made for the test in batch {batch_id}")
            if not writes_first:
                write(batch, batch_id)

        return write_or_fail

    return make, left


def test_failed_consumers_lose_and_repeat_nothing(spark, sf0001, monkeypatch):
    before = failing(stream_monitors.folder_sink, [0, 1, 4], writes_first=False)
    after = failing(stream_monitors.folder_sink, [2], writes_first=True)
    makers = {"alerts.client-bursts": before[0], "metrics.host-latency": after[0]}
    real_sink = stream_monitors.folder_sink
    monkeypatch.setattr(
        stream_monitors, "folder_sink", lambda folder, topic: makers.get(topic, real_sink)(folder, topic)
    )
    make_archiver, archiver_left = failing(stream_archive.archive_batch_writer, [1, 3], writes_first=True)
    monkeypatch.setattr(stream_archive, "archive_batch_writer", make_archiver)
    restarts = Counter()
    monkeypatch.setattr(streams, "supervise", lambda *args, **kwargs: restarts.update(supervise(*args, **kwargs)))

    found = streams.monitor_service_recovery(spark, sf0001)

    assert not before[1] and not after[1] and not archiver_left
    assert +restarts == Counter(client_bursts=3, host_latency=1, raw_archive=2)
    messages = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    want = monitors.all_results(records.parse_records(messages)).select(
        F.col("monitor").alias("consumer"), "window_start", "key_value", "measure"
    )
    documents = archive.archive_documents(messages).select(
        F.lit("raw_archive_load").alias("consumer"), F.col("doc_id").alias("key_value")
    )
    want = want.unionByName(documents, allowMissingColumns=True).withColumn("measure", F.round("measure", 6))
    found = found.withColumn("measure", F.round("measure", 6))
    assert Counter(found.collect()) == Counter(want.collect())


class Query:
    """Stands in for a streaming query that has already ended."""

    isActive, lastProgress = False, None

    def __init__(self, error=None):
        self.exception = lambda: error


def test_a_consumer_that_cannot_start_is_tried_again_and_given_up():
    tries = Counter()

    def start():
        tries["start"] += 1
        if tries["start"] < 3:
            raise ConnectionError("no broker")
        return Query()

    waits = {"until_done": True, "poll_s": 0.001, "first_delay_s": 0.001}
    assert supervise({"late": start, "quick": Query}, **waits) == Counter(late=2, quick=0)
    try:
        supervise({"broken": lambda: Query(ValueError("bad"))}, give_up_after=4, **waits)
    except ValueError:
        return
    raise AssertionError("a consumer that always fails must end the call")
