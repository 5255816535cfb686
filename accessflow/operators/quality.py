"""Data-quality reports over raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records
from accessflow.operators.archive import archivable_messages


def schema_drift_fields(messages: DataFrame) -> DataFrame:
    """Every top-level field name of the raw JSON objects, with counts and sightings.

    Each topic position counts once.  in_wire_schema marks the eight wire
    fields; first_seen and last_seen are broker timestamps.
    """
    # Field names are taken before de-duplicating positions, so the shuffle
    # carries a short list of names instead of the whole document.
    objects = (
        archivable_messages(messages, ["topic", "partition", "offset", "timestamp"])
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            F.array_distinct(F.json_object_keys("_text")).alias("_fields"),
        )
        .dropDuplicates(["topic", "partition", "offset"])
    )
    fields = objects.select("timestamp", F.explode("_fields").alias("field"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.col("field").isin(list(wire.WIRE_FIELDS)).alias("in_wire_schema"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def invalid_record_summary(messages: DataFrame) -> DataFrame:
    """Per broker hour: unusable messages by quarantine reason and typed rows by missing field.

    A typed row counts once under each of no_status, no_request_time,
    no_host and no_client that applies.
    """
    decoded = records.decode_messages(messages, keep=("timestamp",))
    field_reasons = F.filter(
        F.array(
            F.when(F.col("status").isNull(), F.lit("no_status")),
            F.when(F.col("request_time").isNull(), F.lit("no_request_time")),
            F.when(F.col("host").isNull(), F.lit("no_host")),
            F.when(F.col("client_ip").isNull(), F.lit("no_client")),
        ),
        lambda r: r.isNotNull(),
    )
    reasons = F.when(F.col("reason").isNotNull(), F.array("reason")).otherwise(field_reasons)
    return (
        decoded.select(
            wire.hour_start("timestamp").alias("hour_start"),
            F.explode(reasons).alias("reason"),
        )
        .groupBy("hour_start", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Reference SQL (DuckDB) for the quality reports, used by tests.
SCHEMA_DRIFT_FIELDS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM log_messages),
o AS (SELECT "timestamp", CASE WHEN json_valid(txt) THEN txt END::JSON AS j FROM m)
SELECT field, count(*) AS messages,
  field IN ('server', 'client_ip', 'method', 'status', 'request_time', 'host', 'country', '@timestamp')
    AS in_wire_schema,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT "timestamp", unnest(list_distinct(json_keys(j))) AS field FROM o
      WHERE json_type(j) = 'OBJECT')
GROUP BY field
"""

INVALID_RECORD_SUMMARY_SQL = f"""
WITH m AS (
  SELECT "timestamp", value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS txt
  FROM log_messages),
d AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
      FROM m),
r AS (
  SELECT "timestamp", value, txt, j,
    TRY_CAST(NULLIF(regexp_extract(j->>'$."@timestamp"', {records.INTEGER_PART_SQL_PATTERN}, 1), '')
      AS BIGINT) AS es,
    TRY_CAST(TRY_CAST(NULLIF(regexp_extract(j->>'$.status', {records.INTEGER_PART_SQL_PATTERN}, 1), '')
      AS BIGINT) AS INTEGER) AS status,
    CASE WHEN regexp_matches(j->>'$.request_time', {records.DECIMAL_SQL_PATTERN})
      THEN TRY_CAST(j->>'$.request_time' AS FLOAT) END AS rt,
    j->>'$.host' AS host, j->>'$.client_ip' AS client_ip
  FROM d),
reasons AS (
  SELECT "timestamp",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN ['null_value']
         WHEN txt IS NULL THEN ['bad_utf8']
         WHEN j IS NULL THEN ['not_object']
         WHEN es IS NULL THEN ['no_event_time']
         ELSE list_filter([CASE WHEN status IS NULL THEN 'no_status' END,
                           CASE WHEN rt IS NULL THEN 'no_request_time' END,
                           CASE WHEN host IS NULL THEN 'no_host' END,
                           CASE WHEN client_ip IS NULL THEN 'no_client' END], lambda x: x IS NOT NULL)
    END AS rs
  FROM r)
SELECT date_trunc('hour', "timestamp") AS hour_start, reason, count(*) AS rows
FROM (SELECT "timestamp", unnest(rs) AS reason FROM reasons)
GROUP BY ALL
"""
