"""Continuous raw archiving and de-duplication of redelivered messages.

The archiver stores each usable message once per topic position.  Each
micro-batch keeps the first copy of every doc_id and anti-joins against
what earlier batches already stored, so a retried batch, a restart and a
replay of the same input under a fresh checkpoint all add nothing.  A
batch writes only its own sub-folder (``run=<checkpoint>/batch_id=<n>``)
and overwrites it on retry.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accessflow.operators import archive, records
from accessflow.plans.workspace import path_exists
from accessflow.streaming.deliveries import first_deliveries


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored by the streaming archiver: doc_id, doc, run, batch_id."""
    return spark.read.parquet(folder)


def _offset_ranges(docs: DataFrame):
    """(topic, partition, min offset, max offset) of a micro-batch; one row per topic partition."""
    return (
        docs.groupBy("topic", "partition")
        .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        .collect()
    )


def _within(ranges) -> Column:
    cond = F.lit(False)
    for r in ranges:
        cond = cond | (
            (F.col("topic") == r.topic)
            & (F.col("partition") == r.partition)
            & F.col("offset").between(r.lo, r.hi)
        )
    return cond


def archive_batch_writer(
    folder: str, run_id: str, quarantine_folder: str | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer storing each new document once.

    Stored documents keep their topic, partition and offset.  The anti-join
    against earlier batches reads only stored rows inside the batch's offset
    range per topic partition; files are written batch by batch in offset
    order, so Parquet statistics skip everything else.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if quarantine_folder is not None:
            rejected = records.quarantine_records(batch).where(
                F.col("reason").isin("null_value", "bad_utf8", "not_object")
            )
            rejected.write.mode("overwrite").parquet(
                os.path.join(quarantine_folder, f"run={run_id}", f"batch_id={batch_id}")
            )
        docs = archive.archive_documents(batch, keep_position=True).persist()
        try:
            ranges = _offset_ranges(docs)
            if ranges and path_exists(spark, folder):
                stored = (
                    read_archive_folder(spark, folder)
                    .where(~((F.col("run") == run_id) & (F.col("batch_id") == batch_id)))
                    .where(_within(ranges))
                    .select("doc_id")
                )
                new_docs = docs.join(stored, "doc_id", "left_anti")
            else:
                new_docs = docs
            target = os.path.join(folder, f"run={run_id}", f"batch_id={batch_id}")
            new_docs.sortWithinPartitions("topic", "partition", "offset").write.mode(
                "overwrite"
            ).parquet(target)
        finally:
            docs.unpersist()

    return write


def start_archiver(
    messages: DataFrame,
    archive_folder: str,
    checkpoint: str,
    available_now: bool = True,
    quarantine_folder: str | None = None,
) -> StreamingQuery:
    """Start the raw archiver streaming usable messages into ``archive_folder``.

    Values that are not a JSON object go to ``quarantine_folder`` when given.
    """
    run_id = "r" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]
    writer = (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(archive_batch_writer(archive_folder, run_id, quarantine_folder))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def archived_documents(spark: SparkSession, archive_folder: str) -> DataFrame:
    """The archive's documents, one per doc_id."""
    return read_archive_folder(spark, archive_folder).select("doc_id", "doc").dropDuplicates(
        ["doc_id"]
    )


def start_quarantine(messages: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Stream the messages the monitors cannot use into a quarantine table."""
    return (
        records.quarantine_records(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(folder)
    )


def dedup_typed_stream(messages: DataFrame, watermark_s: int | None = None) -> DataFrame:
    """Typed messages with repeated deliveries of a position removed across batches.

    Without a watermark the state remembers every position seen, in one bit
    each.  With ``watermark_s`` the state is bounded by the broker-time
    watermark: copies must arrive within that delay of the original.
    """
    if watermark_s is None:
        return records.typed_log(first_deliveries(messages))
    typed = records.typed_log(messages, keep=("timestamp",))
    deduped = typed.withWatermark("timestamp", f"{watermark_s} seconds").dropDuplicatesWithinWatermark(
        list(records.POSITION_COLUMNS)
    )
    return deduped.select(*records.POSITION_COLUMNS, *records.TYPED_COLUMNS)


def start_dedup(messages: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write the de-duplicated typed stream to a Parquet table (exactly once per file sink)."""
    return (
        dedup_typed_stream(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(folder)
    )
