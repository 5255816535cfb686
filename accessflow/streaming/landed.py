"""Streaming ingest of landed JSON-lines files.

Typed rows and rejected lines of each micro-batch go to two Parquet tables
(``typed`` and ``rejected``) under one folder.  Each batch overwrites its
own sub-folder, so a retried batch replaces its output, and the file
source's checkpoint keeps every path to a single read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accessflow.operators import landed
from accessflow.sources import landing


def ingest_batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(lines: DataFrame, batch_id: int) -> None:
        decoded = landed.decode_lines(landing.number_lines(lines)).persist()
        try:
            typed = decoded.where("reason IS NULL").select(
                *landed.LINE_COLUMNS, *landed.records.TYPED_COLUMNS
            )
            rejected = decoded.where("reason IS NOT NULL").select(
                *landed.LINE_COLUMNS, "reason", "line"
            )
            typed.write.mode("overwrite").parquet(
                os.path.join(folder, "typed", f"batch_id={batch_id}")
            )
            rejected.write.mode("overwrite").parquet(
                os.path.join(folder, "rejected", f"batch_id={batch_id}")
            )
        finally:
            decoded.unpersist()

    return write


def start_landed_ingest(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed files into typed and rejected tables."""
    lines = landing.read_landing_stream(spark, landing_folder, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        ingest_batch_writer(output_folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    """Typed rows written by the streaming ingest (path, line_no and typed fields)."""
    return spark.read.parquet(os.path.join(output_folder, "typed")).drop("batch_id")
