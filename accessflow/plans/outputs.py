"""Writing job results: tables, quarantines, topic backfills and consumer restarts.

These are the side effects the batch jobs feed: each writer is idempotent
for a rerun over the same input (overwrite of its own output, or a ledger
of what was already published).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessflow.operators import archive, landed, records
from accessflow.plans.workspace import materialize, path_exists
from accessflow.sources.topic import MESSAGE_SCHEMA


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (dynamic partition overwrite when partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_quarantine(messages: DataFrame, path: str) -> None:
    """Write the messages the monitors cannot use, with their reason, to their own table."""
    write_table(records.quarantine_records(messages), path, ["reason"])


def write_landed_ingest(lines: DataFrame, typed_path: str, rejected_path: str) -> None:
    """Write landed lines as typed rows and rejected lines, each to its own table."""
    decoded = landed.decode_lines(lines)
    write_table(
        decoded.where(F.col("reason").isNull()).select(
            *landed.LINE_COLUMNS, *records.TYPED_COLUMNS
        ),
        typed_path,
    )
    write_table(
        decoded.where(F.col("reason").isNotNull()).select(*landed.LINE_COLUMNS, "reason", "line"),
        rejected_path,
    )


LEDGER = "path string, partition int, first_offset bigint, lines bigint"


def publish_landed_files(
    spark: SparkSession,
    lines: DataFrame,
    topic_folder: str,
    ledger: str,
    topic_name: str = "weblog.access",
) -> int:
    """Backfill the folder-backed topic from landed lines, skipping files already published.

    Backfilled messages have no key and a topic partition of their own, the
    first one that was free, with offsets that go on from run to run.  The
    ledger is a table that first reserves the offsets of each file; a run
    then publishes the reserved files whose first offset the topic lacks.  A
    run that dies in between is made up for by the next, at the same
    positions.  Returns the number of files published.
    """
    usable = landed.landed_files_to_topic(lines)
    topic = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_folder) if path_exists(spark, topic_folder) else None
    reserved = spark.read.schema(LEDGER).parquet(ledger) if path_exists(spark, ledger) else None
    files = usable.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    last = reserved.agg(F.max("partition"), F.max(F.col("first_offset") + F.col("lines"))).first() if reserved else None
    if last and last[0] is not None:
        files, (partition, start) = files.join(reserved.select("path"), "path", "left_anti"), last
    else:
        highest = topic.agg(F.max("partition")).first()[0] if topic else None
        partition, start = 0 if highest is None else highest + 1, 0
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files.select(
        "path",
        F.lit(partition).alias("partition"),
        (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + start).alias("first_offset"),
        "lines",
    ).write.mode("append").parquet(ledger)

    pending = spark.read.schema(LEDGER).parquet(ledger)
    if topic:
        there = topic.select("partition", F.col("offset").alias("first_offset"))
        pending = pending.join(there, ["partition", "first_offset"], "left_anti")
    pending = materialize(pending)
    in_file = F.row_number().over(Window.partitionBy("path").orderBy("line_no")) - 1
    messages = usable.join(pending, "path").select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic_name).alias("topic"),
        "partition",
        (F.col("first_offset") + in_file).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    count = pending.count()
    if count:
        messages.write.mode("append").parquet(topic_folder)
    return count


def kafka_starting_offsets(resume: DataFrame, group_id: str) -> str:
    """The ``startingOffsets`` JSON that restarts ``group_id`` at its resume offsets.

    ``resume`` is the output of ``consumer_restart_backlog``; it holds one
    row per consumer group and partition, so collecting one group's rows is
    bounded by the topic's partition count.
    """
    offsets: dict[str, dict[str, int]] = {}
    for row in resume.where(F.col("group_id") == group_id).select(
        "topic", "partition", "resume_offset"
    ).collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = int(row.resume_offset)
    return json.dumps(offsets, sort_keys=True)


def write_changelog_latest(latest: DataFrame, path: str) -> None:
    """Write the current value of every result window and key, partitioned by topic."""
    write_table(latest, path, ["topic"])


def write_archive(spark: SparkSession, root: str, docs: DataFrame) -> str:
    """Upsert documents into the archive snapshot under ``root``; returns the new snapshot."""
    return archive.merge_into_archive(spark, root, docs)
