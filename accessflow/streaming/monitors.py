"""The monitors as Structured Streaming queries.

The streaming query is the batch operator applied to a streaming DataFrame:
decode and type the messages, aggregate per (window, key) in the state
store, and publish each changed group as a JSON payload.  With no watermark
(the default) late rows still update old windows and windows never close;
with a watermark, append mode emits each window once when it is final and
its state is dropped.  Hopping windows are kept in blocks of neighbouring ones
and become final with the last of their block.

Results go to a result topic: Kafka in production, or a folder written by
``foreachBatch``, one sub-folder per micro-batch overwritten on retry so a
replayed batch replaces its own output.

Every message carries in its header ``records`` how many records its result
rests on.  That number grows with each update of a group, whatever the batch
boundaries, restarts and replays, so a reader of the topic finds the latest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accessflow.operators import archive, monitors, records

VERSION_HEADER = "records"


@dataclass(frozen=True)
class MonitorSpec:
    """A monitor: how to compute it and how its results are published.

    ``version`` is the column with the number of records behind a result.
    """

    name: str
    topic: str
    key: str
    measure: str
    payload_measure: str
    measure_type: str
    version: str
    build: Callable[[DataFrame], DataFrame]


MONITORS = {
    "client_bursts": MonitorSpec(
        "client_bursts", "alerts.client-bursts", "client_ip", "request_count", "count", "bigint",
        "request_count", monitors.client_bursts,
    ),
    "host_error_bursts": MonitorSpec(
        "host_error_bursts", "alerts.host-errors", "host", "error_count", "count", "bigint",
        "error_count", monitors.host_error_bursts,
    ),
    "country_successes": MonitorSpec(
        "country_successes", "metrics.country-success", "country", "success_count", "count",
        "bigint", "success_count", monitors.country_successes,
    ),
    "host_latency": MonitorSpec(
        "host_latency", "metrics.host-latency", "host", "mean_request_time", "avg(request_time)",
        "double", "record_count", partial(monitors.host_latency, counted=True),
    ),
}


def monitor_results(
    messages: DataFrame, spec: MonitorSpec, watermark_s: int | None = None, resume: DataFrame | None = None
) -> DataFrame:
    """The monitor's rows with their payload, over a batch or streaming message DataFrame.

    With ``resume``, the committed offsets of an earlier consumer, only
    results that rest on a message it had not processed are published; the
    messages before count in them all the same.
    """
    typed = records.parse_records(messages)
    if watermark_s is not None:
        typed = typed.withWatermark("event_time", f"{watermark_s} seconds")
    if resume is None:
        out = spec.build(typed)
    else:
        typed = typed.join(resume, ["topic", "partition"], "left").withColumn("_new", archive.unprocessed())
        out = spec.build(typed, also={"_news": F.col("_new")}).where("_news > 0")
    if watermark_s is None and "changed_at" in out.columns:
        out = out.where(F.col("changed_at") >= F.current_timestamp())
    payload = monitors.result_payload(spec.key, spec.measure, spec.payload_measure)
    version = F.encode(F.col(spec.version).cast("string"), "UTF-8")
    return out.select(
        "window_start",
        "window_end",
        spec.key,
        spec.measure,
        F.encode(payload, "UTF-8").alias("value"),
        F.array(F.struct(F.lit(VERSION_HEADER).alias("key"), version.alias("value"))).alias("headers"),
    )


def folder_sink(folder: str, topic: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer publishing a micro-batch's payloads to a folder-backed topic."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("value", "headers", F.lit(topic).alias("topic"), F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .parquet(os.path.join(folder, f"batch_id={batch_id}"))
        )

    return write


def start_monitor(
    messages: DataFrame,
    spec: MonitorSpec,
    sink_folder: str,
    checkpoint: str,
    *,
    watermark_s: int | None = None,
    available_now: bool = True,
    query_name: str | None = None,
    resume: DataFrame | None = None,
) -> StreamingQuery:
    """Start the monitor as a streaming query publishing to ``sink_folder``.

    Update mode without a watermark re-emits every changed group; with a
    watermark, append mode emits each window once when it is final.
    """
    results = monitor_results(messages, spec, watermark_s, resume)
    writer = (
        results.writeStream.outputMode("update" if watermark_s is None else "append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(folder_sink(sink_folder, spec.topic))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_monitor_kafka(
    messages: DataFrame,
    spec: MonitorSpec,
    bootstrap_servers: str,
    checkpoint: str,
    result_topic: str | None = None,
    watermark_s: int | None = None,
) -> StreamingQuery:
    """Start the monitor publishing unkeyed payloads to a Kafka result topic."""
    return (
        monitor_results(messages, spec, watermark_s)
        .select("value", "headers")
        .writeStream.outputMode("update" if watermark_s is None else "append")
        .format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", result_topic or spec.topic)
        .option("checkpointLocation", checkpoint)
        .queryName(spec.name)
        .start()
    )


def start_monitor_console(messages: DataFrame, spec: MonitorSpec) -> StreamingQuery:
    """Print the monitor's updates, for debugging a deployment."""
    return (
        monitor_results(messages, spec)
        .writeStream.outputMode("update")
        .format("console")
        .option("truncate", "false")
        .start()
    )


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a folder sink published: value, headers, topic, batch_id."""
    return spark.read.parquet(folder)


def last_updates(published: DataFrame, spec: MonitorSpec) -> DataFrame:
    """The last published update per (window_start, key), found by the messages' own versions.

    ``published`` needs the columns value and headers, as a topic read with
    its headers has them.  Columns: window_start, window_end, key, measure, as
    the batch monitor.
    """
    version = F.filter("headers", lambda header: header["key"] == VERSION_HEADER)[0]["value"]
    doc = F.try_parse_json(F.col("value").cast("string"))
    parsed = published.select(
        version.cast("string").cast("bigint").alias("_version"),
        F.try_variant_get(doc, "$.window.start", "timestamp").alias("window_start"),
        F.try_variant_get(doc, "$.window.end", "timestamp").alias("window_end"),
        F.try_variant_get(doc, f'$["{spec.key}"]', "string").alias(spec.key),
        F.try_variant_get(doc, f'$["{spec.payload_measure}"]', spec.measure_type).alias(
            spec.measure
        ),
    )
    latest = parsed.groupBy("window_start", spec.key).agg(
        F.max_by(F.struct("window_end", spec.measure), "_version").alias("_last")
    )
    return latest.select(
        "window_start",
        F.col("_last.window_end").alias("window_end"),
        spec.key,
        F.col(f"_last.{spec.measure}").alias(spec.measure),
    )


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure.

    After ``timeout_s`` the query is stopped and TimeoutError raised, since
    what it has published by then is incomplete.
    """
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"{query.name or query.id} did not finish in {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error


def monitor_starts(
    read_messages: Callable[[], DataFrame],
    sink_root: str,
    checkpoint_root: str,
    *,
    available_now: bool = False,
    resume: Mapping[str, DataFrame] | None = None,
) -> dict[str, Callable[[], StreamingQuery]]:
    """For each of the four monitors, the function that starts or restarts it.

    ``read_messages`` returns a fresh streaming DataFrame of the topic for
    each consumer, so every monitor keeps its own offsets and state; results
    and checkpoints get one folder per monitor.  ``resume`` has, by monitor,
    the committed offsets of a consumer that it takes over.
    """

    def start(name: str) -> StreamingQuery:
        return start_monitor(
            read_messages(),
            MONITORS[name],
            os.path.join(sink_root, name),
            os.path.join(checkpoint_root, name),
            available_now=available_now,
            resume=(resume or {}).get(name),
        )

    return {name: partial(start, name) for name in MONITORS}
