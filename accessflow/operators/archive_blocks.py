"""The raw archive in blocks of neighbouring offsets, of which a merge rewrites only those it changes.

A block holds the documents of one topic partition whose offsets share a
multiple of the block size.  Every merge writes the blocks it changes into new
files, many blocks to a file and in offset order, and then a manifest that
says for each block which merge wrote it last.  Blocks that did not change stay in
the files they are in, a merge that dies leaves the archive as it was, and a
merge that changes nothing writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import archive
from accessflow.plans.workspace import materialize

BLOCK_SIZE = 1_000
BLOCK = ("topic", "partition", "first_offset")
BASE = 1
DOCUMENTS = "block string, doc_id string, doc string, indexed_at timestamp, version int"


def _in_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Documents with the name of their block."""
    first = F.floor(F.col("offset") / size) * size
    placed = archive.split_doc_id(docs).withColumn("block", archive.doc_id("topic", "partition", first))
    return placed.select("block", "doc_id", "doc", "indexed_at", "offset")


def _write(docs: DataFrame, entries: DataFrame, root: str, version: int) -> None:
    """Write the documents of new or changed blocks; their manifest, written last, makes them count."""
    in_order = docs.repartitionByRange("block", "doc_id").sortWithinPartitions("block", "doc_id")
    in_order.select("block", "doc_id", "doc", "indexed_at").write.mode("overwrite").parquet(
        os.path.join(root, "documents", f"version={version}")
    )
    entries.write.mode("overwrite").parquet(os.path.join(root, "manifest", f"version={version:06d}"))


def start_blocks(documents: DataFrame, root: str, size: int = BLOCK_SIZE) -> None:
    """Start an archive under ``root`` with the latest text of each document."""
    latest = documents.groupBy("doc_id").agg(F.max(F.struct("indexed_at", "doc")).alias("last"))
    docs = materialize(_in_blocks(latest.select("doc_id", "last.doc", "last.indexed_at"), size))
    entries = docs.groupBy("block").agg(
        F.lit(BASE).alias("version"),
        F.count(F.lit(1)).alias("documents"),
        F.lit(0).cast("bigint").alias("added"),
        F.lit(0).cast("bigint").alias("changed"),
    )
    _write(docs, entries, root, BASE)


def _manifest(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    newest = archive.latest_snapshot(spark, os.path.join(root, "manifest"))
    if newest is None:
        raise FileNotFoundError(f"no archive of blocks in {root}")
    return spark.read.parquet(newest), int(newest.rsplit("=", 1)[1])


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The archive's documents: block, doc_id, doc, indexed_at."""
    manifest, _ = _manifest(spark, root)
    return _stored(spark, root).join(manifest.select("block", "version"), ["block", "version"]).drop("version")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(os.path.join(root, "documents"))


def blocks_report(spark: SparkSession, root: str) -> DataFrame:
    """Every block with its documents, and how many of them the first version lacks or holds with another text.

    Columns: topic, partition, first_offset, documents, added, changed.
    """
    manifest, _ = _manifest(spark, root)
    named = archive.split_doc_id(manifest.withColumnRenamed("block", "doc_id"))
    return named.select(
        "topic", "partition", F.col("offset").alias("first_offset"), "documents", "added", "changed"
    )


def merge_into_blocks(spark: SparkSession, root: str, docs: DataFrame, size: int = BLOCK_SIZE) -> int:
    """Merge documents (doc_id, doc) into the archive; returns the number of blocks written.

    A document that is not held yet is added, one held with another text
    takes the new one, and both get the time of the merge.  Only the blocks
    that ``docs`` has documents of are read.
    """
    manifest, version = _manifest(spark, root)
    docs = materialize(_in_blocks(docs.withColumn("indexed_at", F.current_timestamp()), size).drop("offset"))
    touched = docs.select("block").distinct()
    stored = _stored(spark, root)
    held = stored.join(manifest.join(touched, "block").select("block", "version"), ["block", "version"])

    columns = ["doc", "indexed_at"]
    both = held.select("block", "doc_id", F.struct(*columns).alias("old"), F.lit(None).alias("new")).unionByName(
        docs.select("block", "doc_id", F.lit(None).alias("old"), F.struct(*columns).alias("new"))
    )
    merged = both.groupBy("block", "doc_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differs = F.col("new").isNotNull() & ~F.col("old.doc").eqNullSafe(F.col("new.doc"))
    merged = materialize(merged.withColumn("differs", differs))
    altered = materialize(merged.where("differs").select("block").distinct())
    written = altered.count()
    if not written:
        return 0

    now = merged.join(altered, "block", "left_semi").select(
        "block", "doc_id", F.when(F.col("differs"), F.col("new")).otherwise(F.col("old")).alias("now")
    )
    now = now.select("block", "doc_id", "now.*")
    first = stored.where(F.col("version") == BASE).join(altered, "block", "left_semi")
    compared = now.join(first.select("doc_id", F.col("doc").alias("first_doc")), "doc_id", "left")
    entries = compared.groupBy("block").agg(
        F.lit(version + 1).alias("version"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("first_doc").isNull()).alias("added"),
        F.count_if(F.col("first_doc") != F.col("doc")).alias("changed"),
    )
    _write(now, manifest.join(altered, "block", "left_anti").unionByName(entries), root, version + 1)
    return written


# Reference SQL (DuckDB) for the report on the archive after the topic is merged into it.
ARCHIVE_OFFSET_BLOCKS_SQL = archive.ARCHIVE_DOCUMENTS_CTE_SQL + r"""
, a AS (SELECT doc_id, first(doc ORDER BY indexed_at DESC, doc DESC) AS doc FROM raw_archive GROUP BY doc_id),
merged AS (
  SELECT coalesce(t.doc_id, a.doc_id) AS doc_id, a.doc_id IS NULL AS is_added,
    coalesce(t.doc <> a.doc, FALSE) AS is_changed
  FROM topic_docs t FULL OUTER JOIN a ON t.doc_id = a.doc_id)
SELECT regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 1) AS topic,
  CAST(regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 2) AS INTEGER) AS "partition",
  CAST(regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 3) AS BIGINT) // 1000 * 1000 AS first_offset,
  count(*) AS documents, count(*) FILTER (is_added) AS added, count(*) FILTER (is_changed) AS changed
FROM merged GROUP BY ALL
"""
