"""Reading the monitors' result topics, which are update changelogs.

Each result message is ``{"window":{"start","end"},<key>,<measure>}``; a
(window, key) is published again whenever its measure changes.  Counts only
rise but means move both ways, so the current value is the one published
last, by broker timestamp with partition and offset breaking ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import wire

# Result topics of the four monitors: topic -> (key field, measure field).
RESULT_TOPICS = {
    "alerts.client-bursts": ("client_ip", "count"),
    "alerts.host-errors": ("host", "count"),
    "metrics.country-success": ("country", "count"),
    "metrics.host-latency": ("host", "avg(request_time)"),
}


def _by_topic(fields: dict[str, str], doc: Column, cast: str) -> Column:
    expr = None
    for topic, field in fields.items():
        value = F.try_variant_get(doc, wire.json_path(field), cast)
        expr = F.when(F.col("topic") == topic, value) if expr is None else expr.when(
            F.col("topic") == topic, value
        )
    return expr


def parse_result_messages(messages: DataFrame, topics: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Result messages as (topic, partition, offset, timestamp, window_start, window_end, key_value, measure)."""
    topics = topics or RESULT_TOPICS
    doc = F.try_parse_json(wire.utf8_text("value"))
    keys = {t: k for t, (k, _) in topics.items()}
    measures = {t: m for t, (_, m) in topics.items()}
    return messages.where(F.col("topic").isin(list(topics))).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.try_variant_get(doc, "$.window.start", "timestamp").alias("window_start"),
        F.try_variant_get(doc, "$.window.end", "timestamp").alias("window_end"),
        _by_topic(keys, doc, "string").alias("key_value"),
        _by_topic(measures, doc, "double").alias("measure"),
    )


def latest_updates(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """The last update per ``keys`` and the number of distinct positions behind it."""
    positions = parsed.dropDuplicates(["topic", "partition", "offset"])
    order = F.struct("timestamp", "partition", "offset")
    return positions.groupBy(*keys).agg(
        F.max_by(F.struct("window_end", "measure"), order).alias("_last"),
        F.count(F.lit(1)).alias("updates"),
    )


def changelog_latest(messages: DataFrame) -> DataFrame:
    """Current value of every (topic, window, key) of the result topics."""
    latest = latest_updates(parse_result_messages(messages), ["topic", "window_start", "key_value"])
    return latest.select(
        "topic",
        "window_start",
        F.col("_last.window_end").alias("window_end"),
        "key_value",
        F.col("_last.measure").alias("measure"),
        "updates",
    )


# Reference SQL (DuckDB) for the changelog reader, used by tests.
CHANGELOG_LATEST_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM result_messages
           WHERE topic IN ('alerts.client-bursts', 'alerts.host-errors', 'metrics.country-success',
                           'metrics.host-latency')),
t AS (SELECT *, try(decode(value)) AS txt FROM p),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END::JSON AS d FROM t),
f AS (
  SELECT topic, "partition", "offset", "timestamp",
    TRY_CAST(d->>'$.window.start' AS TIMESTAMPTZ) AS window_start,
    TRY_CAST(d->>'$.window.end' AS TIMESTAMPTZ) AS window_end,
    CASE topic WHEN 'alerts.client-bursts' THEN d->>'$.client_ip'
               WHEN 'metrics.country-success' THEN d->>'$.country'
               ELSE d->>'$.host' END AS key_value,
    TRY_CAST(CASE WHEN topic = 'metrics.host-latency' THEN d->>'$."avg(request_time)"'
                  ELSE d->>'$.count' END AS DOUBLE) AS measure
  FROM j)
SELECT topic, window_start,
  first(window_end ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS window_end,
  key_value,
  first(measure ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS measure,
  count(*) AS updates
FROM f GROUP BY topic, window_start, key_value
"""
