"""Repeated deliveries across batches and restarts, with state that grows by block."""

from messages import messages, record

from accessflow.sources.topic import publish_file_topic, read_file_topic_stream
from accessflow.streaming.deliveries import first_deliveries


def test_each_position_once_across_batches_and_restarts(spark, tmp_path):
    topic, out, checkpoint = (str(tmp_path / d) for d in ("topic", "out", "checkpoint"))

    def deliver(rows):
        publish_file_topic(rows, topic)
        query = (
            first_deliveries(read_file_topic_stream(spark, topic), offsets_a_block=10)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(out)
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    same = record()
    first = messages(spark, [same] * 25 + [None, b""])
    assert deliver(first.unionByName(first)) == 3
    later = messages(spark, [same] * 30, start_offset=15).unionByName(messages(spark, [same] * 5, partition=1))
    assert deliver(later) == 6
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, i) for i in range(45)] + [(1, i) for i in range(5)]
