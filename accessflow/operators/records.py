"""Decoding, typing, quarantining and re-encoding of wire records.

``decode_messages`` is the single place where message bytes become columns:
it checks UTF-8, reads the JSON once with the wire schema and types its
eight fields.  The typed log (``parse_records``) and the
quarantine (``quarantine_records``) are two filters over that one
projection, so they partition the input exactly: every message lands in one
of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.plans.workspace import materialize, path_exists

TYPED_COLUMNS = (
    "server",
    "client_ip",
    "method",
    "status",
    "request_time",
    "host",
    "country",
    "event_time",
)

POSITION_COLUMNS = ("topic", "partition", "offset")


def typed_fields(rec: Column) -> list[Column]:
    """The eight typed log fields from a wire record (struct of eight strings)."""
    return [
        rec.getField("server").alias("server"),
        rec.getField("client_ip").alias("client_ip"),
        rec.getField("method").alias("method"),
        wire.status_code(rec.getField("status")).alias("status"),
        wire.decimal_float(rec.getField("request_time")).alias("request_time"),
        rec.getField("host").alias("host"),
        rec.getField("country").alias("country"),
        wire.epoch_to_timestamp(rec.getField("@timestamp")).alias("event_time"),
    ]


def read_records(
    df: DataFrame, text: Column, carry: list[str], fields: tuple[str, ...] = wire.WIRE_FIELDS
) -> tuple[DataFrame, Column]:
    """``carry`` columns with the JSON record in ``text`` as ``_rec``, parsed once per row.

    Also returns the condition that ``text`` is exactly one JSON object.
    """
    plain = wire.is_plain_record(F.col("_json"), fields)
    texts = df.select(*carry, text.alias("_json")).select("*", plain.alias("_plain"))
    record = wire.wire_record(F.col("_json"), fields, F.col("_plain"))
    parsed = texts.select("*", F.explode(F.array(record)).alias("_rec"))
    return parsed, wire.is_one_object(F.col("_json"), F.col("_rec"), F.col("_plain"))


def decode_json_text(df: DataFrame, text: Column, carry: list[str], more: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``text`` once per row into the typed fields, those in ``more`` as text, and ``_is_object``.

    The JSON is read with the wire schema, and both that record and the
    typed fields are handed over through a one-row ``inline``, so that
    filters on them stay above it instead of being pushed down and parsing
    the text again.
    """
    parsed, is_object = read_records(df, text, carry, (*wire.WIRE_FIELDS, *more))
    fields = [*typed_fields(F.col("_rec")), *(F.col("_rec")[name].alias(name) for name in more)]
    return parsed.select(*carry, F.inline(F.array(F.struct(*fields, is_object.alias("_is_object")))))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = (), more: tuple[str, ...] = ()) -> DataFrame:
    """Message rows with their typed fields and, for unusable ones, a reason.

    Output: topic, partition, offset, the ``keep`` columns, ``value``, the
    eight typed fields, the wire fields in ``more`` and ``reason`` (null for a usable record), the first
    of null_value, bad_utf8, not_object and no_event_time that applies.
    Never fails on malformed, empty or undecodable values.
    """
    text = wire.utf8_text("value")
    with_valid = messages.select(
        *POSITION_COLUMNS,
        *keep,
        "value",
        (F.col("value").isNull() | (F.length("value") == 0)).alias("_empty"),
        F.is_valid_utf8(text).alias("_valid"),
    )
    decoded = decode_json_text(
        with_valid, wire.utf8_text("value"), [*POSITION_COLUMNS, *keep, "value", "_empty", "_valid"], more
    )
    reason = (
        F.when(F.col("_empty"), F.lit("null_value"))
        .when(~F.col("_valid"), F.lit("bad_utf8"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("event_time").isNull(), F.lit("no_event_time"))
    )
    return decoded.withColumn("reason", reason).drop("_empty", "_valid", "_is_object")


def parse_records(messages: DataFrame) -> DataFrame:
    """The typed log: one row per usable message, repeated deliveries kept.

    Columns: topic, partition, offset, server, client_ip, method, status,
    request_time, host, country, event_time.
    """
    return (
        decode_messages(messages)
        .where(F.col("reason").isNull())
        .select(*POSITION_COLUMNS, *TYPED_COLUMNS)
    )


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Messages the monitors cannot use, with the first reason that applies.

    Reasons: null_value, bad_utf8, not_object, no_event_time.  value_text is
    the value decoded with invalid byte sequences replaced by U+FFFD.
    """
    return quarantined(decode_messages(messages).where(F.col("reason").isNotNull()))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Decoded messages as the quarantine keeps them."""
    text = F.make_valid_utf8(wire.utf8_text("value")).alias("value_text")
    return decoded.select(*POSITION_COLUMNS, "reason", text)


def typed_documents(documents: DataFrame) -> DataFrame:
    """Typed fields of archived documents (doc_id, doc) that have an event time."""
    typed = decode_json_text(documents, F.col("doc"), ["doc_id"])
    return typed.where(F.col("_is_object") & F.col("event_time").isNotNull()).drop("_is_object")


def typed_log(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed log with extra message columns (such as the broker ``timestamp``) kept."""
    return (
        decode_messages(messages, keep)
        .where(F.col("reason").isNull())
        .select(*POSITION_COLUMNS, *keep, *TYPED_COLUMNS)
    )


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): collapses repeated deliveries."""
    return df.dropDuplicates(list(POSITION_COLUMNS))


def typed_log_table(messages: DataFrame) -> DataFrame:
    """De-duplicated typed log with UTC event date and hour for partitioning."""
    typed = distinct_positions(parse_records(messages))
    seconds = F.unix_seconds("event_time")
    return typed.select(
        "*",
        F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("event_date"),
        F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int").alias("event_hour"),
    )


def write_typed_log_table(typed: DataFrame, path: str) -> None:
    """Add rows to the typed log table, partitioned by event date and hour.

    The hours present in ``typed`` are written again, with the rows they held
    before; each topic position stays once, so a rerun changes nothing and a
    later part of an hour joins the earlier one.  Large hours are split over
    several files.
    """
    spark, hour = typed.sparkSession, ["event_date", "event_hour"]
    rows = typed
    if path_exists(spark, path):
        held = spark.read.schema(typed.schema).parquet(path).join(typed.select(*hour).distinct(), hour, "left_semi")
        # Written elsewhere first: the table can't be replaced while it is read.
        rows = materialize(distinct_positions(typed.unionByName(held.select(*typed.columns))))
    (
        rows.hint("rebalance", *hour)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*hour)
        .parquet(path)
    )


def encode_wire_records(typed: DataFrame) -> DataFrame:
    """Typed log rows back to wire messages (topic, partition, offset, value).

    value is UTF-8 JSON with the eight wire fields as strings in producer
    order; null fields are left out.  Typing the value again gives back the
    row's fields exactly.
    """
    record = F.struct(
        F.col("server").alias("server"),
        F.col("client_ip").alias("client_ip"),
        F.col("method").alias("method"),
        F.col("status").cast("string").alias("status"),
        F.col("request_time").cast("string").alias("request_time"),
        F.col("host").alias("host"),
        F.col("country").alias("country"),
        F.unix_seconds("event_time").cast("string").alias("@timestamp"),
    )
    return typed.select(
        *POSITION_COLUMNS,
        F.encode(F.to_json(record), "UTF-8").alias("value"),
    )


# Reference SQL (DuckDB) for the typed log, used by tests to check the Spark
# operators against an independent engine.  ``typed_log_cte`` defines the
# relation ``typed_log`` (the ``carry`` columns, the typed fields and whole
# epoch seconds ``event_sec``) over a relation ``_msg`` that has the carry
# columns and the message text ``_txt`` (null when it is not valid UTF-8);
# queries append their own SELECT after it.
INTEGER_PART_SQL_PATTERN = r"'^\s*([+-]?[0-9]{1,11})(?:[.][0-9]*)?\s*$'"
DECIMAL_SQL_PATTERN = r"'^\s*[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\s*$'"


def typed_log_cte(msg_sql: str, carry: str) -> str:
    return f"""
WITH _msg AS ({msg_sql}),
_doc AS (
  SELECT *, CASE WHEN json_valid(_txt) AND json_type(_txt::JSON) = 'OBJECT' THEN _txt::JSON END AS _j
  FROM _msg),
_fields AS (
  SELECT {carry},
    _j->>'$.server' AS server, _j->>'$.client_ip' AS client_ip, _j->>'$.method' AS method,
    _j->>'$.status' AS _status, _j->>'$.request_time' AS _rt, _j->>'$.host' AS host,
    _j->>'$.country' AS country, _j->>'$."@timestamp"' AS _ts
  FROM _doc WHERE _j IS NOT NULL),
_typed AS (
  SELECT {carry}, server, client_ip, method,
    TRY_CAST(TRY_CAST(NULLIF(regexp_extract(_status, {INTEGER_PART_SQL_PATTERN}, 1), '') AS BIGINT)
      AS INTEGER) AS status,
    CASE WHEN regexp_matches(_rt, {DECIMAL_SQL_PATTERN}) THEN TRY_CAST(_rt AS FLOAT) END AS request_time,
    host, country,
    TRY_CAST(NULLIF(regexp_extract(_ts, {INTEGER_PART_SQL_PATTERN}, 1), '') AS BIGINT) AS event_sec
  FROM _fields),
typed_log AS (
  SELECT *, to_timestamp(event_sec) AS event_time FROM _typed WHERE event_sec IS NOT NULL)
"""


MESSAGE_TEXT_SQL = """
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE try(decode(value)) END AS _txt
  FROM log_messages"""

TYPED_LOG_CTE_SQL = typed_log_cte(MESSAGE_TEXT_SQL, 'topic, "partition", "offset", "timestamp"')

PARSE_RECORDS_SQL = TYPED_LOG_CTE_SQL + """
SELECT topic, "partition", "offset", server, client_ip, method, status, request_time,
  host, country, event_time
FROM typed_log
"""

TYPED_LOG_TABLE_SQL = TYPED_LOG_CTE_SQL + """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", server, client_ip,
  method, status, request_time, host, country, event_time,
  CAST(to_timestamp(event_sec) AT TIME ZONE 'UTC' AS DATE) AS event_date,
  CAST((event_sec // 3600) % 24 AS INTEGER) AS event_hour
FROM typed_log
"""

DEDUPED_TYPED_LOG_SQL = TYPED_LOG_CTE_SQL + """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", server, client_ip,
  method, status, request_time, host, country, event_time
FROM typed_log
"""
