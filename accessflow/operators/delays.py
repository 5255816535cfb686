"""How late the burst monitors could raise their alerts, measured by two clocks.

A window crosses its threshold at the n-th smallest event time of its records,
and its alert can be raised once n of them have reached the topic, at the n-th
smallest broker time.  Only the n smallest times of a key matter in any
second, and only n of a window, so Spark drops all others before it shuffles
them, however busy the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.operators import episodes, monitors, records
from accessflow.operators.windows import window_starts


def nth_in_windows(rows: DataFrame, key: str, clock: str, n: int, size_s: int) -> DataFrame:
    """The n-th smallest ``clock`` of every key and window, hopping by 1 s, that holds n rows.

    Returns the key, window_start, window_end and the clock's column.
    """
    second, start = F.unix_seconds("event_time").alias("_second"), F.explode(window_starts("event_time", size_s, 1))
    clocks = rows.select(key, second, "event_time", F.col(clock).alias("_clock"))
    in_second = F.row_number().over(Window.partitionBy(key, "_second").orderBy("_clock"))
    smallest = clocks.withColumn("_rank", in_second).where(F.col("_rank") <= n)
    in_window = F.row_number().over(Window.partitionBy(key, "_start").orderBy("_clock"))
    return (
        smallest.select(key, start.alias("_start"), "_clock")
        .withColumn("_rank", in_window)
        .where(F.col("_rank") == n)
        .select(
            key,
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
            F.col("_clock").alias(clock),
        )
    )


def _episode_delays(rows: DataFrame, monitor: str, key: str, n: int, size_s: int) -> DataFrame:
    crossed = nth_in_windows(rows, key, "event_time", n, size_s).withColumnRenamed("event_time", "crossed_at")
    alertable = nth_in_windows(rows, key, "timestamp", n, size_s).withColumnRenamed("timestamp", "alertable_at")
    windows = crossed.unionByName(alertable, allowMissingColumns=True).withColumn("_n", F.lit(n))
    clocks = ["crossed_at", "alertable_at"]
    found = episodes.merge_alert_windows(windows, key, "_n", size_s, "episode_start", "episode_end", clocks)
    delay = (F.unix_micros("alertable_at") - F.unix_micros("crossed_at")) / F.lit(1e6)
    return found.select(
        F.lit(monitor).alias("monitor"),
        F.col(key).alias("key_value"),
        "episode_start",
        *clocks,
        delay.alias("delay_seconds"),
    )


def alert_delay(typed: DataFrame) -> DataFrame:
    """For every client burst and host error episode, when it crossed its threshold and could first be reported.

    ``typed`` is the typed log with the broker ``timestamp``; repeated
    deliveries count again, as in the monitors.  A delay is negative when
    records claim times after their arrival.
    """
    errors = typed.where(monitors.status_between(*monitors.CLIENT_ERROR))
    clients = _episode_delays(typed, "client_bursts", "client_ip", 11, 20)
    return clients.unionByName(_episode_delays(errors, "host_error_bursts", "host", 16, 30))


# Reference SQL (DuckDB): all times of every window in one sorted list.
def _delays_sql(monitor: str, key: str, n: int, size_s: int, where: str) -> str:
    return f"""
SELECT '{monitor}' AS monitor, k AS key_value, to_timestamp(min(s)) AS episode_start,
  min(crossed) AS crossed_at, min(alertable) AS alertable_at,
  (epoch_us(min(alertable)) - epoch_us(min(crossed))) / 1e6 AS delay_seconds
FROM (
  SELECT *, sum(new) OVER (PARTITION BY k ORDER BY s ROWS UNBOUNDED PRECEDING) AS episode
  FROM (
    SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY k ORDER BY s) <= {size_s} THEN 0 ELSE 1 END AS new
    FROM (
      SELECT {key} AS k, event_sec - i AS s, list_sort(list(event_time))[{n}] AS crossed,
        list_sort(list("timestamp"))[{n}] AS alertable
      FROM typed_log, range({size_s}) r(i) WHERE {where}
      GROUP BY ALL HAVING count(*) >= {n})))
GROUP BY k, episode
"""


ALERT_DELAY_SQL = (
    records.TYPED_LOG_CTE_SQL
    + _delays_sql("client_bursts", "client_ip", 11, 20, "TRUE")
    + "UNION ALL"
    + _delays_sql("host_error_bursts", "host", 16, 30, "status BETWEEN 400 AND 499")
)
