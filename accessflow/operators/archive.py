"""The raw document archive: every usable topic record stored once per position.

A document's identity is its topic position, ``topic+partition+offset``, so
redelivering a message is idempotent while equal payloads at different
positions stay separate documents.  The archive is a Parquet table of
(doc_id, doc, indexed_at); merges write a new snapshot version instead of
rewriting files that are being read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records

DOC_ID_PATTERN = r"^(.*)\+([0-9]+)\+([0-9]+)$"

def doc_id(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """``topic+partition+offset`` as decimal text."""
    return F.concat_ws(
        "+",
        wire.col_of(topic),
        wire.col_of(partition).cast("string"),
        wire.col_of(offset).cast("string"),
    )


def with_object_flag(df: DataFrame, text: Column, carry: list[str]) -> DataFrame:
    """``carry`` columns plus ``_is_object``: whether ``text`` is exactly one JSON object.

    The flag is computed in one projection and handed over through a
    one-row ``inline``, so a filter on it is not pushed below and does not
    re-evaluate the text checks once per reference.
    """
    parsed, flag = records.read_records(df, text, carry)
    return parsed.select(*carry, F.inline(F.array(F.struct(flag.alias("_is_object")))))


def archivable_messages(messages: DataFrame, carry: list[str]) -> DataFrame:
    """Messages whose value is valid UTF-8 holding exactly one JSON object, with ``_text``."""
    text = wire.utf8_text("value")
    valid = messages.select(*carry, F.when(F.is_valid_utf8(text), text).alias("_text"))
    flagged = with_object_flag(valid.where(F.col("_text").isNotNull()), F.col("_text"), [*carry, "_text"])
    return flagged.where("_is_object").drop("_is_object")


def archive_documents(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Documents for the archive: one per distinct topic position holding a JSON object.

    The document is the message text unchanged; values that are not a JSON
    object are left to the quarantine.  With ``keep_position`` the topic,
    partition and offset are kept beside doc_id and doc.
    """
    position = ["topic", "partition", "offset"]
    docs = _documents(archivable_messages(messages, position), F.col("_text"))
    return docs if keep_position else docs.select("doc_id", "doc")


def _documents(messages: DataFrame, text: Column) -> DataFrame:
    position = ["topic", "partition", "offset"]
    return messages.select(doc_id(*position).alias("doc_id"), text.alias("doc"), *position).dropDuplicates(["doc_id"])


def decoded_documents(decoded: DataFrame) -> DataFrame:
    """The same documents from messages that are decoded already, those without an event time included."""
    objects = decoded.where("reason IS NULL OR reason = 'no_event_time'")
    return _documents(objects, wire.utf8_text("value")).select("doc_id", "doc")


def archive_count(archive: DataFrame) -> DataFrame:
    """Number of distinct documents held (a document written twice counts once)."""
    return archive.select(F.count_distinct("doc_id").alias("documents"))


def archive_merge(archive: DataFrame, topic_docs: DataFrame) -> DataFrame:
    """Upsert topic documents into the archive: one row per doc_id of either.

    The topic's text wins; otherwise the archive text with the latest
    indexed_at.  ``source`` says where the id occurs.  One shuffle on doc_id.
    """
    return _merged(archive, topic_docs).select("doc_id", "doc", "source")


def _merged(archive: DataFrame, topic_docs: DataFrame) -> DataFrame:
    """``archive_merge`` with what the archive held, ``archived`` (_at, doc)."""
    a = archive.select(
        "doc_id", "doc", F.lit(0).alias("_from_topic"), F.col("indexed_at").alias("_at")
    )
    t = topic_docs.select(
        "doc_id", "doc", F.lit(1).alias("_from_topic"), F.lit(None).cast("timestamp").alias("_at")
    )
    merged = a.unionByName(t).groupBy("doc_id").agg(
        F.max_by("doc", F.struct("_from_topic", "_at")).alias("doc"),
        F.max(F.when(F.col("_from_topic") == 0, F.struct("_at", "doc"))).alias("archived"),
        F.max("_from_topic").alias("_any_topic"),
        F.min("_from_topic").alias("_any_archive"),
    )
    source = (
        F.when((F.col("_any_topic") == 1) & (F.col("_any_archive") == 0), F.lit("both"))
        .when(F.col("_any_topic") == 1, F.lit("topic"))
        .otherwise(F.lit("archive"))
    )
    return merged.select("doc_id", "doc", source.alias("source"), "archived")


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest ``version=N`` snapshot under ``root``, if any."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            success = status.getPath().toString() + "/_SUCCESS"
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(success)):
                versions.append(int(name.split("=", 1)[1]))
    if not versions:
        return None
    return os.path.join(root, f"version={max(versions):06d}")


def write_first_snapshot(archive: DataFrame, root: str) -> None:
    """Start a versioned archive under ``root`` with the latest text of each document."""
    latest = archive.groupBy("doc_id").agg(F.max(F.struct("indexed_at", "doc")).alias("_last"))
    latest.select("doc_id", "_last.doc", "_last.indexed_at").write.parquet(os.path.join(root, "version=000001"))


def merge_into_archive(spark: SparkSession, root: str, topic_docs: DataFrame) -> str:
    """Merge ``topic_docs`` into the archive snapshot under ``root``; return the new snapshot.

    Each merge writes ``version=N+1`` next to the current snapshot and readers
    take the newest complete one, so a failed merge leaves the archive as it
    was and merging the same input again yields the same documents.
    """
    current = latest_snapshot(spark, root)
    if current is None:
        base = spark.createDataFrame([], "doc_id string, doc string, indexed_at timestamp")
        next_version = 1
    else:
        base = spark.read.parquet(current)
        next_version = int(current.rsplit("=", 1)[1]) + 1
    merged = _merged(base, topic_docs)
    # A document that stays as it was keeps its time, so a repeated merge changes nothing.
    same = F.col("archived.doc") == F.col("doc")
    stamped = merged.select(
        "doc_id", "doc", F.when(same, F.col("archived._at")).otherwise(F.current_timestamp()).alias("indexed_at")
    )
    target = os.path.join(root, f"version={next_version:06d}")
    stamped.write.mode("overwrite").parquet(target)
    return target


def split_doc_id(df: DataFrame) -> DataFrame:
    """Adds topic, partition and offset parsed from doc_id (split at its last two '+')."""
    return df.select(
        "*",
        F.regexp_extract("doc_id", DOC_ID_PATTERN, 1).alias("topic"),
        F.regexp_extract("doc_id", DOC_ID_PATTERN, 2).try_cast("int").alias("partition"),
        F.regexp_extract("doc_id", DOC_ID_PATTERN, 3).try_cast("bigint").alias("offset"),
    )


def latest_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Latest commit per (group, topic, partition) by committed_at, ties to the higher offset."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("next_offset")
    )


def unprocessed() -> Column:
    """Whether a message lies at or beyond its consumer's committed ``next_offset``, if there is one."""
    return F.col("offset") >= F.coalesce("next_offset", "offset")


def archive_coverage(archive: DataFrame, commits: DataFrame, group_id: str = "raw-archiver") -> DataFrame:
    """Per archived (topic, partition): offset range, documents, gaps and the archiver's commit."""
    offsets = split_doc_id(archive.select("doc_id")).select("topic", "partition", "offset")
    per_partition = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("documents"),
    )
    commit = latest_commits(commits, group_id).select(
        "topic", "partition", F.col("next_offset").alias("committed_next_offset")
    )
    return per_partition.join(commit, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "documents",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("documents")).alias("missing"),
        "committed_next_offset",
    )


def archive_client_lookup(archive: DataFrame, client: str) -> DataFrame:
    """Every archived document whose top-level string ``client_ip`` equals ``client``.

    A substring test on the raw text skips documents that cannot match
    before any JSON is parsed; documents with escape sequences are parsed
    regardless, since an escaped value can equal ``client``.
    """
    candidates = archive.where(F.col("doc").contains(client) | F.col("doc").contains("\\u"))
    objects = with_object_flag(candidates, F.col("doc"), ["doc_id", "doc", "indexed_at"]).where(
        "_is_object"
    )
    # The Variant parser tells strings from numbers but refuses repeated names.
    value = F.try_variant_get(F.try_parse_json("doc"), wire.json_path("client_ip"), "variant")
    is_string = F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(True))
    matches = objects.where((wire.wire_record(F.col("doc"))["client_ip"] == F.lit(client)) & is_string)
    return matches.groupBy("doc_id").agg(
        F.min_by("doc", "indexed_at").alias("doc"),
        F.min("indexed_at").alias("first_indexed_at"),
    )


def producer_retry_report(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once: byte-equal values at two or more distinct positions.

    Positions are first counted by a hash of the payload; only payloads whose
    hash repeats are then moved and compared byte for byte.
    """
    position = ["topic", "partition", "offset"]
    sent = messages.where(F.length("value") > 0).select(
        *position, "value", "timestamp", F.xxhash64("value").alias("_hash")
    )
    repeated = (
        sent.select(*position, "_hash").distinct().groupBy("_hash").count().where("count >= 2").select("_hash")
    )
    return (
        sent.join(repeated, "_hash", "left_semi")
        .dropDuplicates(position)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("positions") >= 2)
    )


def consumer_restart_backlog(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: resume offset, backlog and how far behind.

    Every group gets a row for every partition of the topic.  The distinct
    resume offsets of a partition cut it into intervals; positions are
    counted once per interval, whatever the number of groups, and a group's
    backlog is the sum of the intervals from its own on.
    """
    place = ["topic", "partition"]
    positions = messages.groupBy(*place, "offset").agg(F.min("timestamp").alias("timestamp"))
    partitions = positions.groupBy(*place).agg(
        F.min("offset").alias("_earliest"), F.max("timestamp").alias("_latest_ts")
    )
    latest = latest_commits(commits).withColumnRenamed("next_offset", "_committed")
    resume = (
        commits.select("group_id")
        .distinct()
        .crossJoin(partitions)  # this product is the result's keys
        .join(latest, ["group_id", *place], "left")
        .select(
            "group_id",
            *place,
            F.coalesce("_committed", "_earliest").alias("resume_offset"),
            F.col("_committed").isNull().alias("from_earliest"),
            "_latest_ts",
        )
    )
    cuts = resume.groupBy(*place).agg(F.array_sort(F.collect_set("resume_offset")).alias("_cuts"))
    passed = F.filter("_cuts", lambda cut: cut <= F.col("offset"))
    intervals = (
        positions.join(cuts, place)
        .withColumn("_from", F.try_element_at(passed, F.lit(-1)))
        .groupBy(*place, "_from")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("offset", "timestamp")).alias("_first"))
    )
    ahead = (
        resume.select("group_id", *place, "resume_offset")
        .join(intervals, place)
        .where(F.col("_from") >= F.col("resume_offset"))
        .groupBy("group_id", *place)
        .agg(F.sum("_n").alias("_backlog"), F.min("_first")["timestamp"].alias("_first_ts"))
    )
    seconds = (F.unix_micros("_latest_ts") - F.unix_micros("_first_ts")).cast("double") / 1_000_000.0
    return resume.join(ahead, ["group_id", *place], "left").select(
        "group_id",
        *place,
        "resume_offset",
        "from_earliest",
        F.coalesce("_backlog", F.lit(0)).cast("bigint").alias("backlog"),
        F.coalesce(seconds, F.lit(0.0)).alias("behind_seconds"),
    )


# Reference SQL (DuckDB) for the archive jobs, used by tests.
ARCHIVE_DOCUMENTS_CTE_SQL = """
WITH _m AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS _txt
  FROM log_messages),
topic_docs AS (
  SELECT DISTINCT topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR)
    AS doc_id, _txt AS doc
  FROM _m WHERE json_valid(_txt) AND json_type(CASE WHEN json_valid(_txt) THEN _txt END::JSON) = 'OBJECT')
"""

RAW_ARCHIVE_LOAD_SQL = ARCHIVE_DOCUMENTS_CTE_SQL + "SELECT doc_id, doc FROM topic_docs"

ARCHIVE_COUNT_SQL = "SELECT count(DISTINCT doc_id) AS documents FROM raw_archive"

ARCHIVE_MERGE_SQL = ARCHIVE_DOCUMENTS_CTE_SQL + """
, a AS (SELECT doc_id, first(doc ORDER BY indexed_at DESC) AS doc FROM raw_archive GROUP BY doc_id)
SELECT coalesce(t.doc_id, a.doc_id) AS doc_id, coalesce(t.doc, a.doc) AS doc,
  CASE WHEN t.doc_id IS NOT NULL AND a.doc_id IS NOT NULL THEN 'both'
       WHEN t.doc_id IS NOT NULL THEN 'topic' ELSE 'archive' END AS source
FROM topic_docs t FULL OUTER JOIN a ON t.doc_id = a.doc_id
"""

ARCHIVE_COVERAGE_SQL = r"""
WITH o AS (
  SELECT regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 1) AS topic,
    CAST(regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 2) AS INTEGER) AS "partition",
    CAST(regexp_extract(doc_id, '^(.*)\+([0-9]+)\+([0-9]+)$', 3) AS BIGINT) AS "offset"
  FROM raw_archive),
p AS (
  SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
    count(DISTINCT "offset") AS documents
  FROM o GROUP BY ALL),
c AS (
  SELECT topic, "partition", first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS n
  FROM offset_commits WHERE group_id = 'raw-archiver' GROUP BY ALL)
SELECT p.topic, p."partition", min_offset, max_offset, documents,
  max_offset - min_offset + 1 - documents AS missing, c.n AS committed_next_offset
FROM p LEFT JOIN c ON p.topic = c.topic AND p."partition" = c."partition"
"""

ARCHIVE_CLIENT_LOOKUP_SQL = """
WITH d AS (SELECT *, CASE WHEN json_valid(doc) THEN doc END::JSON AS j FROM raw_archive)
SELECT doc_id, first(doc ORDER BY indexed_at) AS doc, min(indexed_at) AS first_indexed_at
FROM d
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.client_ip') = 'VARCHAR'
  AND j->>'$.client_ip' = '198.51.100.23'
GROUP BY doc_id
"""

PRODUCER_RETRY_REPORT_SQL = """
SELECT value, count(*) AS positions, min("timestamp") AS first_timestamp,
  max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM log_messages
      WHERE value IS NOT NULL AND octet_length(value) > 0)
GROUP BY value HAVING count(*) >= 2
"""

CONSUMER_RESTART_BACKLOG_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_messages),
parts AS (
  SELECT topic, "partition", min("offset") AS earliest, max("timestamp") AS latest_ts
  FROM pos GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM offset_commits),
latest AS (
  SELECT group_id, topic, "partition",
    first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS committed
  FROM offset_commits GROUP BY ALL),
resume AS (
  SELECT g.group_id, p.topic, p."partition", coalesce(l.committed, p.earliest) AS resume_offset,
    l.committed IS NULL AS from_earliest, p.latest_ts
  FROM groups g CROSS JOIN parts p
  LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = p.topic AND l."partition" = p."partition")
SELECT r.group_id, r.topic, r."partition", r.resume_offset, r.from_earliest,
  count(DISTINCT x."offset") AS backlog,
  CASE WHEN count(x."offset") > 0
    THEN (epoch_us(r.latest_ts) - epoch_us(first(x."timestamp" ORDER BY x."offset"))) / 1e6
    ELSE 0.0 END AS behind_seconds
FROM resume r LEFT JOIN pos x
  ON x.topic = r.topic AND x."partition" = r."partition" AND x."offset" >= r.resume_offset
GROUP BY r.group_id, r.topic, r."partition", r.resume_offset, r.from_earliest, r.latest_ts
"""
