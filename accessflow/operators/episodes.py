"""Gaps-and-islands: merge a key's time-ordered events into runs.

A new island starts wherever the gap to the previous event time of the same
key exceeds ``gap_s``.  Ordering a whole key in one task would put a hot key
(a crawler, a scanner) in a single task, so the work is split in two levels:

1. events are ordered within (key, time bucket) and split into runs there;
2. only the run summaries, at most a few per bucket, are ordered per key and
   chained into islands.

Both levels are ordinary window functions; the result equals a single
ordered pass over each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.operators import records

BUCKET_SECONDS = 3600


def _new_run(t: Column, prev: Column, gap_s: int) -> Column:
    return prev.isNull() | ((t - prev) > F.lit(gap_s))


def runs_within_buckets(
    df: DataFrame, keys: Sequence[str], t_col: str, gap_s: int, bucket_s: int = BUCKET_SECONDS
) -> DataFrame:
    """Adds ``_bucket`` and ``_run`` (start time of the event's run in its bucket)."""
    t = F.col(t_col)
    with_bucket = df.withColumn("_bucket", F.floor(t / F.lit(bucket_s)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(t_col)
    flagged = with_bucket.withColumn("_new", _new_run(t, F.lag(t).over(w), gap_s))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("_run", F.max(F.when(F.col("_new"), t)).over(running)).drop("_new")


def islands_of_runs(runs: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Chains run summaries (keys, _bucket, _run, _run_last) into islands.

    Adds ``_island``: the start time of the island holding the run.
    """
    w = Window.partitionBy(*keys).orderBy("_run")
    flagged = runs.withColumn(
        "_new", _new_run(F.col("_run"), F.lag("_run_last").over(w), gap_s)
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        "_island", F.max(F.when(F.col("_new"), F.col("_run"))).over(running)
    ).drop("_new")


def merge_alert_windows(
    alerts: DataFrame,
    key: str,
    measure: str,
    gap_s: int,
    start_name: str,
    end_name: str,
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Merge a key's alert windows whose starts are at most ``gap_s`` apart.

    One row per merged run: key, start (first window_start), end (last
    window_end), windows (alert rows merged), peak_count (largest measure) and
    the smallest value of each column in ``earliest``.
    """
    keys = [key]
    rows = alerts.select(
        key,
        F.unix_seconds("window_start").alias("_t"),
        F.unix_seconds("window_end").alias("_end"),
        F.col(measure).alias("_m"),
        *earliest,
    )
    first = [F.min(c).alias(c) for c in earliest]
    with_runs = runs_within_buckets(rows, keys, "_t", gap_s)
    runs = with_runs.groupBy(key, "_bucket", "_run").agg(
        F.max("_t").alias("_run_last"),
        F.max("_end").alias("_run_end"),
        F.count(F.lit(1)).alias("_windows"),
        F.max("_m").alias("_peak"),
        *first,
    )
    islands = islands_of_runs(runs, keys, gap_s)
    return islands.groupBy(key, "_island").agg(
        F.timestamp_seconds(F.first("_island")).alias(start_name),
        F.timestamp_seconds(F.max("_run_end")).alias(end_name),
        F.sum("_windows").alias("windows"),
        F.max("_peak").alias("peak_count"),
        *first,
    ).drop("_island")


def burst_episodes(client_bursts: DataFrame, gap_s: int = 20) -> DataFrame:
    """Client burst windows merged into episodes: client_ip, episode_start, episode_end, windows, peak_count."""
    return merge_alert_windows(
        client_bursts, "client_ip", "request_count", gap_s, "episode_start", "episode_end"
    ).select("client_ip", "episode_start", "episode_end", "windows", "peak_count")


def host_error_episodes(host_error_bursts: DataFrame, gap_s: int = 30) -> DataFrame:
    """Host 4xx-burst windows merged into incidents: host, incident_start, incident_end, windows, peak_count."""
    return merge_alert_windows(
        host_error_bursts, "host", "error_count", gap_s, "incident_start", "incident_end"
    ).select("host", "incident_start", "incident_end", "windows", "peak_count")


def client_sessions(typed: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each client's requests split into sessions at gaps longer than ``gap_s``.

    Rows are first counted per (client, second, host), so a crawler's many
    requests in one second cost a row per host, and then per run of an hour
    and host.  Only these are ordered per client to chain runs into sessions.
    """
    keys = ["client_ip"]
    per_host_second = (
        typed.where(F.col("client_ip").isNotNull())
        .groupBy("client_ip", F.unix_seconds("event_time").alias("_t"), "host")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    with_runs = runs_within_buckets(per_host_second, keys, "_t", gap_s)
    runs = with_runs.groupBy("client_ip", "_bucket", "_run", "host").agg(
        F.max("_t").alias("_last"), F.sum("_n").alias("_n")
    )
    # By range, so that all hosts of a run see the runs before it and not each other.
    in_time = Window.partitionBy("client_ip").orderBy("_run")
    before = F.max("_last").over(in_time.rangeBetween(Window.unboundedPreceding, -1))
    first = F.when(_new_run(F.col("_run"), before, gap_s), F.col("_run"))
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn("_first", first)
        .withColumn("_island", F.max("_first").over(so_far))
        .groupBy("client_ip", "_island")
        .agg(
            F.max("_last").alias("_last"),
            F.sum("_n").alias("requests"),
            F.count_distinct("host").alias("hosts"),
        )
        .select(
            "client_ip",
            F.timestamp_seconds("_island").alias("session_start"),
            F.timestamp_seconds("_last").alias("session_end"),
            "requests",
            "hosts",
        )
    )


# Reference SQL (DuckDB): the same islands in one ordered pass per key.
def _episodes_sql(key: str, size_s: int, where: str, above: int, names: tuple[str, str]) -> str:
    return records.TYPED_LOG_CTE_SQL + f"""
, alerts AS (
  SELECT s, {key}, count(*) AS m
  FROM (SELECT {key}, event_sec - i AS s FROM typed_log, range({size_s}) r(i) WHERE {where})
  GROUP BY s, {key} HAVING count(*) > {above}),
flagged AS (
  SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > {size_s} THEN 1 ELSE 0 END AS new
  FROM alerts WINDOW w AS (PARTITION BY {key} ORDER BY s)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY {key} ORDER BY s ROWS UNBOUNDED PRECEDING) AS grp FROM flagged)
SELECT {key}, to_timestamp(min(s)) AS {names[0]}, to_timestamp(max(s) + {size_s}) AS {names[1]},
  count(*) AS windows, max(m) AS peak_count
FROM numbered GROUP BY {key}, grp
"""


BURST_EPISODES_SQL = _episodes_sql("client_ip", 20, "TRUE", 10, ("episode_start", "episode_end"))
HOST_ERROR_EPISODES_SQL = _episodes_sql(
    "host", 30, "status BETWEEN 400 AND 499", 15, ("incident_start", "incident_end")
)

CLIENT_SESSIONS_SQL = records.TYPED_LOG_CTE_SQL + """
, rows_ AS (SELECT client_ip, event_sec, host FROM typed_log WHERE client_ip IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(event_sec) OVER w IS NULL OR event_sec - lag(event_sec) OVER w > 1800
    THEN 1 ELSE 0 END AS new
  FROM rows_ WINDOW w AS (PARTITION BY client_ip ORDER BY event_sec)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY client_ip ORDER BY event_sec
    ROWS UNBOUNDED PRECEDING) AS grp FROM flagged)
SELECT client_ip, to_timestamp(min(event_sec)) AS session_start,
  to_timestamp(max(event_sec)) AS session_end, count(*) AS requests, count(DISTINCT host) AS hosts
FROM numbered GROUP BY client_ip, grp
"""
