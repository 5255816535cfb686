"""The four monitors over the typed log, with their defaults as parameters.

* ``client_bursts``: clients with more than 10 requests in a 20 s window
  hopping by 1 s.
* ``host_error_bursts``: hosts with more than 15 client errors (4xx) in a
  30 s window hopping by 1 s.
* ``country_successes``: 2xx responses per country per minute.
* ``host_latency``: mean response time per host per minute.

Each is one call to ``windowed_aggregate`` or ``hopping_counts`` and
therefore runs unchanged on a table or a stream.  ``also`` counts the
records of a window that meet further conditions.  Keys compare as exact
text and a null key is a group of its own, as ``groupBy`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records
from accessflow.operators.windows import hopping_counts, pane_counts, windowed_aggregate


def status_between(lo: int, hi: int) -> Column:
    return F.col("status").between(lo, hi)


def _counted(conditions: dict[str, Column] | None) -> dict[str, Column]:
    return {name: F.count_if(met) for name, met in (conditions or {}).items()}


CLIENT_ERROR = (400, 499)
SUCCESS = (200, 299)
SERVER_ERROR = (500, 599)


def client_window_counts(
    typed: DataFrame,
    size_s: int = 20,
    hop_s: int = 1,
    *,
    panes: bool = False,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Requests per client in every hopping window that holds one, no threshold."""
    if panes:
        return pane_counts(typed, ["client_ip"], "request_count", size_s=size_s, hop_s=hop_s)
    return hopping_counts(
        typed,
        ["client_ip"],
        {"request_count": F.lit(True), **(also or {})},
        size_s=size_s,
        hop_s=hop_s,
    )


def client_bursts(
    typed: DataFrame,
    size_s: int = 20,
    hop_s: int = 1,
    above: int = 10,
    *,
    panes: bool = False,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """(window_start, window_end, client_ip, request_count) with request_count > above."""
    counts = client_window_counts(typed, size_s, hop_s, panes=panes, also=also)
    return counts.where(F.col("request_count") > above)


def host_error_bursts(
    typed: DataFrame,
    size_s: int = 30,
    hop_s: int = 1,
    above: int = 15,
    status_range: tuple[int, int] = CLIENT_ERROR,
    *,
    panes: bool = False,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """(window_start, window_end, host, error_count) with error_count > above."""
    where = status_between(*status_range)
    if panes:
        out = pane_counts(
            typed, ["host"], "error_count", size_s=size_s, hop_s=hop_s, where=where
        )
    else:
        out = hopping_counts(
            typed,
            ["host"],
            {"error_count": F.lit(True), **(also or {})},
            size_s=size_s,
            hop_s=hop_s,
            where=where,
        )
    return out.where(F.col("error_count") > above)


def country_successes(
    typed: DataFrame,
    size_s: int = 60,
    status_range: tuple[int, int] = SUCCESS,
    *,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """(window_start, window_end, country, success_count) per minute, no empty minutes."""
    return windowed_aggregate(
        typed,
        ["country"],
        {"success_count": F.count(F.lit(1)), **_counted(also)},
        size_s=size_s,
        where=status_between(*status_range),
    )


def host_latency(
    typed: DataFrame, size_s: int = 60, *, counted: bool = False, also: dict[str, Column] | None = None
) -> DataFrame:
    """(window_start, window_end, host, mean_request_time) over every status.

    The mean is taken in double precision over the 32-bit values; null
    latencies are skipped but still make the group exist.  With ``counted``
    the number of records, those without a latency included, is added as
    record_count.
    """
    measures = {"mean_request_time": F.avg(F.col("request_time").cast("double"))}
    if counted:
        measures["record_count"] = F.count(F.lit(1))
    return windowed_aggregate(typed, ["host"], measures | _counted(also), size_s=size_s)


def all_results(typed: DataFrame) -> DataFrame:
    """Rows of the four monitors in one shape: monitor, its window, key_value and measure."""
    results = {
        "client_bursts": (client_bursts(typed), "client_ip", "request_count"),
        "host_error_bursts": (host_error_bursts(typed), "host", "error_count"),
        "country_successes": (country_successes(typed), "country", "success_count"),
        "host_latency": (host_latency(typed), "host", "mean_request_time"),
    }
    rows = [
        df.select(
            F.lit(monitor).alias("monitor"),
            "window_start",
            "window_end",
            F.col(key).alias("key_value"),
            F.col(measure).cast("double").alias("measure"),
        )
        for monitor, (df, key, measure) in results.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def result_payload(key: str, measure: str, measure_name: str) -> Column:
    """A result message: {"window":{"start","end"},<key>,<measure>} as compact JSON.

    Window bounds are written in UTC like 2026-05-04T07:13:09.000Z whatever
    the session time zone; a null key or measure is left out.
    """
    record = F.struct(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias(
            "window"
        ),
        F.col(key).alias(key),
        F.col(measure).alias(measure_name),
    )
    return F.to_json(record, wire.PAYLOAD_JSON_OPTIONS)


def client_burst_payloads(bursts: DataFrame) -> DataFrame:
    """Burst alerts rendered as the alert topic's JSON messages."""
    return bursts.select(
        "window_start",
        "client_ip",
        result_payload("client_ip", "request_count", "count").alias("payload"),
    )


def _hopping_count_sql(key: str, count_name: str, size_s: int, where: str, having: str) -> str:
    return f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + {size_s}) AS window_end, {key},
  count(*) AS {count_name}
FROM (SELECT {key}, event_sec - i AS s FROM typed_log, range({size_s}) r(i) WHERE {where})
GROUP BY s, {key}
{having}
"""


# Reference SQL (DuckDB) for the monitors, over the typed log of records.py.
CLIENT_WINDOW_COUNTS_SQL = records.TYPED_LOG_CTE_SQL + _hopping_count_sql(
    "client_ip", "request_count", 20, "TRUE", ""
)
CLIENT_BURSTS_SQL = records.TYPED_LOG_CTE_SQL + _hopping_count_sql(
    "client_ip", "request_count", 20, "TRUE", "HAVING count(*) > 10"
)
HOST_ERROR_BURSTS_SQL = records.TYPED_LOG_CTE_SQL + _hopping_count_sql(
    "host", "error_count", 30, "status BETWEEN 400 AND 499", "HAVING count(*) > 15"
)
COUNTRY_SUCCESSES_SQL = records.TYPED_LOG_CTE_SQL + """
SELECT to_timestamp(event_sec // 60 * 60) AS window_start,
  to_timestamp(event_sec // 60 * 60 + 60) AS window_end, country, count(*) AS success_count
FROM typed_log WHERE status BETWEEN 200 AND 299
GROUP BY ALL
"""
HOST_LATENCY_SQL = records.TYPED_LOG_CTE_SQL + """
SELECT to_timestamp(event_sec // 60 * 60) AS window_start,
  to_timestamp(event_sec // 60 * 60 + 60) AS window_end, host,
  avg(CAST(request_time AS DOUBLE)) AS mean_request_time
FROM typed_log
GROUP BY ALL
"""
