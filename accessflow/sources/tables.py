"""Batch readers for the tables the jobs work on.

Every table is a Parquet dataset under one folder; the folder is always an
argument, so the same jobs run against any deployment's storage.  Readers
only declare the scan: column pruning and filters are pushed into the
Parquet reader by Catalyst when the jobs select and filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of a message read from a topic (the Kafka source's columns we use).
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def split_count(df: DataFrame) -> int | None:
    """Number of partitions ``df`` is read or computed in, if the session can tell."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster (Spark Connect).
        return None


def log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the input topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, base_dir, "log_messages")


def raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived raw documents: doc_id, doc, indexed_at."""
    return read_table(spark, base_dir, "raw_archive")


def landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of landed JSON-lines files: path, modified, line_no, line."""
    return read_table(spark, base_dir, "landed_lines")


def result_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the four result topics: value, topic, partition, offset, timestamp."""
    return read_table(spark, base_dir, "result_messages")


def offset_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commit history of the input topic's consumer groups."""
    return read_table(spark, base_dir, "offset_commits")


def client_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyst reviews of clients: client_ip, verdict, reviewed_at, analyst."""
    return read_table(spark, base_dir, "client_verdicts")
