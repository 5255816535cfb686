"""Run the four monitors and the raw archiver continuously against Kafka.

    python -m accessflow.streaming.service \
        --bootstrap-servers broker:9092 --topic weblog.access \
        --checkpoints hdfs:///accessflow/checkpoints --archive hdfs:///accessflow/archive

Each monitor is an independent consumer of the input topic with its own
checkpoint, publishing unkeyed JSON updates to its result topic; the
archiver stores each usable record once per topic position.  A consumer that
fails is started again from its checkpoint while the others run on.
"""

from __future__ import annotations

import argparse
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accessflow.sources import topic
from accessflow.streaming import archive, monitors
from accessflow.streaming.supervision import Start, supervise


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="accessflow.streaming.service")
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--topic", default="weblog.access")
    parser.add_argument("--checkpoints", required=True, help="shared folder for checkpoints")
    parser.add_argument("--archive", required=True, help="folder of the raw archive")
    parser.add_argument("--quarantine", default=None, help="folder for unusable messages")
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None)
    parser.add_argument(
        "--watermark-seconds",
        type=int,
        default=None,
        help="close windows this long after the newest event time (bounded state)",
    )
    return parser.parse_args(argv)


def consumers(spark: SparkSession, args: argparse.Namespace) -> dict[str, Start]:
    """For each consumer of the topic, the function that starts it from its own checkpoint."""

    def read() -> DataFrame:
        return topic.read_kafka_stream(
            spark,
            args.bootstrap_servers,
            args.topic,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )

    def start_monitor(name: str) -> StreamingQuery:
        return monitors.start_monitor_kafka(
            read(),
            monitors.MONITORS[name],
            args.bootstrap_servers,
            os.path.join(args.checkpoints, name),
            watermark_s=args.watermark_seconds,
        )

    def start_archiver() -> StreamingQuery:
        return archive.start_archiver(
            read(),
            args.archive,
            os.path.join(args.checkpoints, "raw_archive"),
            available_now=False,
            quarantine_folder=args.quarantine,
        )

    return {name: partial(start_monitor, name) for name in monitors.MONITORS} | {"raw_archive": start_archiver}


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("accessflow-monitors").getOrCreate()
    supervise(consumers(spark, args))


if __name__ == "__main__":
    main()
