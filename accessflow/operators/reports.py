"""Reports over the typed log: traffic shape, data quality and lateness.

All of these are aggregations keyed by a time bucket plus a dimension, so
they shuffle once on that key after a map-side partial aggregate.  Where a
report needs an order (top clients, watermark simulation) the ordering is
split so that no single task sees a whole hour or the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records
from accessflow.operators.monitors import CLIENT_ERROR, SERVER_ERROR, SUCCESS, status_between
from accessflow.operators.windows import windowed_aggregate


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def hourly(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    return df.withColumn("hour_start", wire.hour_start(time_col))


def alert_digest_hourly(client_bursts: DataFrame, host_error_bursts: DataFrame) -> DataFrame:
    """Per UTC hour: alert rows and distinct alerted keys of both burst monitors."""
    clients = client_bursts.select(
        wire.hour_start("window_start").alias("hour_start"),
        F.lit("client").alias("_kind"),
        F.col("client_ip").alias("_key"),
    )
    hosts = host_error_bursts.select(
        wire.hour_start("window_start").alias("hour_start"),
        F.lit("host").alias("_kind"),
        F.col("host").alias("_key"),
    )
    # A null key counts as one key: count distinct over a null-safe encoding.
    key = F.coalesce(F.concat(F.lit("k"), "_key"), F.lit("n"))
    return (
        clients.unionByName(hosts)
        .groupBy("hour_start")
        .agg(
            _count_if(F.col("_kind") == "client").alias("client_windows"),
            F.count_distinct(F.when(F.col("_kind") == "client", key)).alias("alerted_clients"),
            _count_if(F.col("_kind") == "host").alias("host_windows"),
            F.count_distinct(F.when(F.col("_kind") == "host", key)).alias("alerted_hosts"),
        )
    )


def client_host_fanout(typed: DataFrame) -> DataFrame:
    """Per (UTC hour, client): distinct hosts, requests and 4xx responses."""
    return (
        hourly(typed.where(F.col("client_ip").isNotNull()))
        .groupBy("hour_start", "client_ip")
        .agg(
            F.count_distinct("host").alias("hosts"),
            F.count(F.lit(1)).alias("requests"),
            _count_if(status_between(*CLIENT_ERROR)).alias("client_errors"),
        )
    )


def lateness_profile(typed_with_ts: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per UTC event hour: rows, late rows, early rows and the largest lateness in seconds.

    ``typed_with_ts`` is the typed log with the broker ``timestamp`` kept.
    """
    lateness = (
        F.unix_micros("timestamp").cast("double") / F.lit(1_000_000.0)
        - F.unix_seconds("event_time").cast("double")
    )
    return (
        hourly(typed_with_ts)
        .withColumn("_lateness", lateness)
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("_lateness") > late_after_s).alias("late_rows"),
            _count_if(F.col("_lateness") < 0).alias("early_rows"),
            F.max("_lateness").alias("max_lateness"),
        )
    )


def watermark_drop_count(
    typed_with_ts: DataFrame, delay_s: int = 60, slice_s: int = 1
) -> DataFrame:
    """Per UTC event hour: rows and rows a ``delay_s`` watermark would drop.

    Rows are taken in arrival order (broker timestamp, partition, offset); a
    row is too late when its event time is earlier than the largest event
    time seen strictly before it, minus the delay.  That running maximum is
    found in slices of ``slice_s`` seconds of broker time: rows are ordered
    within their slice only, and slices are seeded with the maximum of those
    before them, first by hour and then within the hour.
    """
    order = ["timestamp", "partition", "offset"]
    slice_ = F.floor(F.unix_seconds("timestamp") / slice_s)
    rows = typed_with_ts.select(*order, F.unix_seconds("event_time").alias("_t"), slice_.alias("_slice"))
    before = (Window.unboundedPreceding, -1)
    within = Window.partitionBy("_slice").orderBy(*order)
    local = rows.withColumn("_local_max", F.max("_t").over(within.rowsBetween(*before)))
    slices = rows.groupBy("_slice").agg(F.max("_t").alias("_slice_max"))
    slices = slices.withColumn("_hour", F.floor(F.col("_slice") * slice_s / 3600))
    hours = slices.groupBy("_hour").agg(F.max("_slice_max").alias("_hour_max"))
    hours = hours.select("_hour", F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(*before)).alias("_hours_max"))
    in_hour = Window.partitionBy("_hour").orderBy("_slice").rowsBetween(*before)
    prefix = slices.withColumn("_slices_max", F.max("_slice_max").over(in_hour)).join(hours, "_hour")
    prefix = prefix.select("_slice", F.greatest("_slices_max", "_hours_max").alias("_prior_max"))
    seen = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    return (
        local.join(prefix, "_slice")
        .withColumn("_too_late", seen.isNotNull() & (F.col("_t") < seen - F.lit(delay_s)))
        .groupBy(F.timestamp_seconds(F.col("_t") - F.pmod("_t", F.lit(3600))).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("_too_late")).alias("too_late"),
        )
    )


def country_success_rate(typed: DataFrame) -> DataFrame:
    """Per (minute, country): requests, 2xx successes and their share."""
    out = windowed_aggregate(
        typed,
        ["country"],
        {
            "requests": F.count(F.lit(1)),
            "successes": _count_if(status_between(*SUCCESS)),
        },
        size_s=60,
    )
    return out.select(
        "window_start",
        "country",
        "requests",
        "successes",
        (F.col("successes") / F.col("requests")).alias("success_rate"),
    )


def status_class(status: Column) -> Column:
    """'1xx' to '5xx' by the hundreds digit of 100-599, else 'other'."""
    return F.when(
        status.between(100, 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("other"))


def host_status_mix(typed: DataFrame) -> DataFrame:
    """Responses per (minute, host, status class)."""
    out = windowed_aggregate(
        typed.withColumn("status_class", status_class(F.col("status"))),
        ["host", "status_class"],
        {"responses": F.count(F.lit(1))},
        size_s=60,
    )
    return out.select("window_start", "host", "status_class", "responses")


def host_minute_summary(typed: DataFrame) -> DataFrame:
    """One health row per (minute, host): traffic, errors, latency and clients."""
    rt = F.col("request_time").cast("double")
    out = windowed_aggregate(
        typed,
        ["host"],
        {
            "requests": F.count(F.lit(1)),
            "client_errors": _count_if(status_between(*CLIENT_ERROR)),
            "server_errors": _count_if(status_between(*SERVER_ERROR)),
            "mean_request_time": F.avg(rt),
            "max_request_time": F.max(rt),
            "distinct_clients": F.count_distinct("client_ip"),
        },
        size_s=60,
    )
    return out.drop("window_end")


def slow_request_share(typed: DataFrame, limit_s: float = 1.0, size_s: int = 300) -> DataFrame:
    """Per (5-minute window, host): timed requests, those slower than ``limit_s``, and the share."""
    out = windowed_aggregate(
        typed,
        ["host"],
        {
            "timed": F.count(F.lit(1)),
            "slow": _count_if(F.col("request_time") > F.lit(limit_s).cast("float")),
        },
        size_s=size_s,
        where=F.col("request_time").isNotNull(),
    )
    return out.select(
        "window_start", "host", "timed", "slow", (F.col("slow") / F.col("timed")).alias("slow_share")
    )


def server_throughput(typed: DataFrame) -> DataFrame:
    """Requests and 5xx responses per (minute, edge server)."""
    out = windowed_aggregate(
        typed,
        ["server"],
        {
            "requests": F.count(F.lit(1)),
            "errors": _count_if(status_between(*SERVER_ERROR)),
        },
        size_s=60,
    )
    return out.drop("window_end")


def latency_quantiles(typed: DataFrame, size_s: int = 300, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 response time per (5-minute window, host).

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy its rank error is at most 1/1000 of the group size, ten times
    inside a 1% rank tolerance, and groups under 1,000 rows are ranked
    exactly.
    """
    q = F.percentile_approx(F.col("request_time").cast("double"), [0.5, 0.95, 0.99], accuracy)
    out = windowed_aggregate(
        typed,
        ["host"],
        {"timed": F.count(F.lit(1)), "_q": q},
        size_s=size_s,
        where=F.col("request_time").isNotNull(),
    )
    return out.select(
        "window_start",
        "host",
        "timed",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_clients_approx(typed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per (minute, host).

    A relative standard deviation of 2% keeps 95% of estimates within 5%
    with 4,096 registers (about 3 KB) per group; small groups are counted
    almost exactly by HyperLogLog++'s linear counting.  The estimate is
    clamped to the group's row count, which it can never exceed in truth.
    """
    out = windowed_aggregate(
        typed,
        ["host"],
        {
            "_est": F.approx_count_distinct("client_ip", rsd),
            "_rows": F.count(F.lit(1)),
        },
        size_s=60,
    )
    return out.select("window_start", "host", F.least("_est", "_rows").alias("clients"))


def country_unique_clients(typed: DataFrame) -> DataFrame:
    """Exact distinct clients and requests per (UTC event hour, country)."""
    return (
        hourly(typed)
        .groupBy("hour_start", "country")
        .agg(
            F.count_distinct("client_ip").alias("clients"),
            F.count(F.lit(1)).alias("requests"),
        )
    )


def top_clients_hourly(typed: DataFrame, k: int = 10, spread: int = 256) -> DataFrame:
    """The ``k`` busiest clients of each UTC event hour with their 4xx/5xx counts.

    Ranking per hour is split in two steps so that no task sorts a whole
    hour's clients: first the top ``k`` within (hour, hash bucket of the
    client), then the top ``k`` among those ``spread * k`` candidates.
    """
    counts = (
        hourly(typed.where(F.col("client_ip").isNotNull()))
        .groupBy("hour_start", "client_ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(F.col("status").between(400, 599)).alias("errors"),
        )
    )
    order = [F.col("requests").desc(), F.col("client_ip").asc()]
    bucket = F.pmod(F.xxhash64("client_ip"), F.lit(spread))
    local = Window.partitionBy("hour_start", "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
    )
    overall = Window.partitionBy("hour_start").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(overall))
        .where(F.col("rank") <= k)
        .select("hour_start", F.col("rank").cast("int"), "client_ip", "requests", "errors")
    )


def heavy_hitter_clients(typed: DataFrame, share: float = 0.005) -> DataFrame:
    """Clients sending at least ``share`` of all requests with a non-null client.

    Counts are exact: the per-client count is a hash aggregate that is
    combined map-side and spills when it outgrows memory, and the total is
    their sum.
    """
    clients = typed.where(F.col("client_ip").isNotNull())
    per_client = clients.groupBy("client_ip").agg(F.count(F.lit(1)).alias("est_requests"))
    total = per_client.select(F.sum("est_requests")).scalar()
    return per_client.where(F.col("est_requests") >= total * F.lit(share)).select(
        "client_ip", "est_requests"
    )


def burst_threshold_calibration(window_counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC hour of window_start: the smallest threshold exceeded by at most ``share`` of rows.

    Works on the histogram of request_count per hour (one row per distinct
    count), so the ordering step is tiny whatever the data volume.
    """
    hist = (
        window_counts.withColumn("hour_start", wire.hour_start("window_start"))
        .groupBy("hour_start", "request_count")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    w_total = Window.partitionBy("hour_start")
    desc = Window.partitionBy("hour_start").orderBy(F.col("request_count").desc())
    above = desc.rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("groups", F.sum("_rows").over(w_total)).withColumn(
        "_above", F.coalesce(F.sum("_rows").over(above), F.lit(0))
    )
    eligible = ranked.where(F.col("_above") <= F.col("groups") * F.lit(share))
    return eligible.groupBy("hour_start").agg(
        F.first("groups").alias("groups"),
        F.min("request_count").alias("threshold"),
        F.min_by("_above", "request_count").alias("alerting"),
    ).select(
        "hour_start",
        F.col("groups").cast("bigint"),
        F.col("threshold").cast("bigint"),
        F.col("alerting").cast("bigint"),
    )


def host_traffic_anomalies(typed: DataFrame, z: float = 4.0) -> DataFrame:
    """Host minutes whose request count is more than ``z`` robust deviations from the host's median.

    The median and the median absolute deviation are exact, over the host's
    per-minute counts (one row per host minute, however hot the host).
    """
    minutes = windowed_aggregate(
        typed.where(F.col("host").isNotNull()),
        ["host"],
        {"requests": F.count(F.lit(1))},
        size_s=60,
    ).drop("window_end")
    medians = minutes.groupBy("host").agg(
        F.median(F.col("requests").cast("double")).alias("median_requests")
    )
    with_median = minutes.join(medians, "host")
    mads = with_median.groupBy("host").agg(
        F.median(F.abs(F.col("requests") - F.col("median_requests"))).alias("_mad")
    )
    score = (F.col("requests") - F.col("median_requests")) / (F.lit(1.4826) * F.col("_mad"))
    return (
        with_median.join(mads, "host")
        .where(F.col("_mad") > 0)
        .withColumn("score", score)
        .where(F.abs(F.col("score")) > z)
        .select("window_start", "host", "requests", "median_requests", "score")
    )


def host_incident_clients(typed: DataFrame, incidents: DataFrame) -> DataFrame:
    """Clients behind each host error incident: their 4xx responses and share of the incident's.

    Errors are counted per (host, client, second) and meet the incidents of
    their host and hour, so a host with many incidents isn't compared with
    all of them.
    """
    errors = (
        typed.where(status_between(*CLIENT_ERROR))
        .groupBy("host", "client_ip", F.unix_seconds("event_time").alias("_t"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_hour", F.floor(F.col("_t") / 3600))
    )
    start, end = F.unix_seconds("incident_start"), F.unix_seconds("incident_end")
    spans = incidents.select(
        F.col("host").alias("_host"),
        "incident_start",
        "incident_end",
        F.explode(F.sequence(F.floor(start / 3600), F.floor((end - 1) / 3600))).alias("_span_hour"),
    )
    inside = (
        F.col("host").eqNullSafe(F.col("_host"))
        & (F.col("_hour") == F.col("_span_hour"))
        & (F.col("_t") >= F.unix_seconds("incident_start"))
        & (F.col("_t") < F.unix_seconds("incident_end"))
    )
    clients = (
        errors.join(spans, inside)
        .groupBy("host", "incident_start", "incident_end", "client_ip")
        .agg(F.sum("_n").alias("errors"))
    )
    incident = Window.partitionBy("host", "incident_start")
    return clients.withColumn("error_share", F.col("errors") / F.sum("errors").over(incident))


def page_usage(messages: DataFrame) -> DataFrame:
    """Requests, visitors, missing pages and bytes per host and page, each topic position once.

    Only messages with a ``path`` count; its query string is cut off.
    """
    typed = records.decode_messages(messages, more=("path", "bytes_sent")).where(F.col("reason").isNull())
    visits = records.distinct_positions(
        typed.where(F.col("path").isNotNull()).select(
            *records.POSITION_COLUMNS,
            "host",
            "client_ip",
            "status",
            F.substring_index("path", "?", 1).alias("page"),
            F.when(F.col("bytes_sent").rlike(r"^[0-9]{1,15}\z"), F.col("bytes_sent")).alias("_bytes"),
        )
    )
    return visits.groupBy("host", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        _count_if(F.col("status") == 404).alias("not_found"),
        F.coalesce(F.sum(F.col("_bytes").try_cast("bigint")), F.lit(0)).alias("bytes_sent"),
    )


def country_successes_filled(country_successes: DataFrame, step_s: int = 60) -> DataFrame:
    """Success counts as a gap-free per-minute series for each country.

    Every minute with successes also gives the empty minutes up to the
    country's next one, a day at a time, so a single time far in the future
    makes many rows and no large one.
    """
    minutes = country_successes.select(F.unix_seconds("window_start").alias("_m"), "country", "success_count")
    following = F.lead("_m").over(Window.partitionBy("country").orderBy("_m"))
    day = 86_400 // step_s * step_s
    days = minutes.withColumn("_last", F.coalesce(following - step_s, F.col("_m"))).withColumn(
        "_day", F.explode(F.sequence("_m", "_last", F.lit(day).cast("bigint")))
    )
    day_end = F.least(F.col("_last"), F.col("_day") + (day - step_s))
    filled = days.withColumn("_minute", F.explode(F.sequence("_day", day_end, F.lit(step_s).cast("bigint"))))
    return filled.select(
        F.timestamp_seconds("_minute").alias("window_start"),
        "country",
        F.when(F.col("_minute") == F.col("_m"), F.col("success_count")).otherwise(0).cast("bigint").alias("success_count"),
    )


# Reference SQL (DuckDB) for the reports, used by tests to check the Spark
# operators against an independent engine.  Relations are named after the
# tables; the typed log comes from records.TYPED_LOG_CTE_SQL.
_T = records.TYPED_LOG_CTE_SQL
_HOUR = "to_timestamp(event_sec // 3600 * 3600)"
_MINUTE = "to_timestamp(event_sec // 60 * 60)"

CLIENT_HOST_FANOUT_SQL = _T + f"""
SELECT {_HOUR} AS hour_start, client_ip, count(DISTINCT host) AS hosts, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors
FROM typed_log WHERE client_ip IS NOT NULL GROUP BY ALL
"""

LATENESS_PROFILE_SQL = _T + f"""
SELECT {_HOUR} AS hour_start, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us("timestamp") / 1e6 - event_sec > 60) AS late_rows,
  count(*) FILTER (WHERE epoch_us("timestamp") / 1e6 - event_sec < 0) AS early_rows,
  max(epoch_us("timestamp") / 1e6 - event_sec) AS max_lateness
FROM typed_log GROUP BY ALL
"""

WATERMARK_DROP_COUNT_SQL = _T + f"""
SELECT {_HOUR} AS hour_start, count(*) AS rows,
  count(*) FILTER (WHERE event_sec < seen - 60) AS too_late
FROM (SELECT event_sec, max(event_sec) OVER (ORDER BY "timestamp", "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM typed_log)
GROUP BY ALL
"""

COUNTRY_SUCCESS_RATE_SQL = _T + f"""
SELECT {_MINUTE} AS window_start, country, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS successes,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) / count(*) AS success_rate
FROM typed_log GROUP BY ALL
"""

HOST_STATUS_MIX_SQL = _T + f"""
SELECT {_MINUTE} AS window_start, host,
  CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END
    AS status_class,
  count(*) AS responses
FROM typed_log GROUP BY ALL
"""

HOST_MINUTE_SUMMARY_SQL = _T + f"""
SELECT {_MINUTE} AS window_start, host, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  avg(CAST(request_time AS DOUBLE)) AS mean_request_time,
  max(CAST(request_time AS DOUBLE)) AS max_request_time,
  count(DISTINCT client_ip) AS distinct_clients
FROM typed_log GROUP BY ALL
"""

SLOW_REQUEST_SHARE_SQL = _T + """
SELECT to_timestamp(event_sec // 300 * 300) AS window_start, host, count(*) AS timed,
  count(*) FILTER (WHERE request_time > CAST(1.0 AS FLOAT)) AS slow,
  count(*) FILTER (WHERE request_time > CAST(1.0 AS FLOAT)) / count(*) AS slow_share
FROM typed_log WHERE request_time IS NOT NULL GROUP BY ALL
"""

SERVER_THROUGHPUT_SQL = _T + f"""
SELECT {_MINUTE} AS window_start, server, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM typed_log GROUP BY ALL
"""

COUNTRY_UNIQUE_CLIENTS_SQL = _T + f"""
SELECT {_HOUR} AS hour_start, country, count(DISTINCT client_ip) AS clients, count(*) AS requests
FROM typed_log GROUP BY ALL
"""

TOP_CLIENTS_HOURLY_SQL = _T + f"""
SELECT hour_start, CAST(rank AS INTEGER) AS rank, client_ip, requests, errors FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, client_ip ASC) AS rank
  FROM (SELECT {_HOUR} AS hour_start, client_ip, count(*) AS requests,
          count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors
        FROM typed_log WHERE client_ip IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

HEAVY_HITTER_CLIENTS_SQL = _T + """
SELECT client_ip, count(*) AS est_requests FROM typed_log WHERE client_ip IS NOT NULL
GROUP BY client_ip
HAVING count(*) >= 0.005 * (SELECT count(*) FROM typed_log WHERE client_ip IS NOT NULL)
"""

BURST_THRESHOLD_CALIBRATION_SQL = _T + """
, windows AS (
  SELECT s, client_ip, count(*) AS request_count
  FROM (SELECT client_ip, event_sec - i AS s FROM typed_log, range(20) r(i)) GROUP BY ALL),
hist AS (
  SELECT s // 3600 * 3600 AS h, request_count, count(*) AS n FROM windows GROUP BY ALL),
ranked AS (
  SELECT h, request_count, sum(n) OVER (PARTITION BY h) AS groups,
    coalesce(sum(n) OVER (PARTITION BY h ORDER BY request_count DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM hist)
SELECT to_timestamp(h) AS hour_start, CAST(any_value(groups) AS BIGINT) AS groups,
  CAST(min(request_count) AS BIGINT) AS threshold, CAST(arg_min(above, request_count) AS BIGINT) AS alerting
FROM ranked WHERE above <= 0.01 * groups GROUP BY h
"""

HOST_TRAFFIC_ANOMALIES_SQL = _T + f"""
, minutes AS (
  SELECT {_MINUTE} AS window_start, host, count(*) AS requests FROM typed_log
  WHERE host IS NOT NULL GROUP BY ALL),
med AS (SELECT host, median(CAST(requests AS DOUBLE)) AS median_requests FROM minutes GROUP BY host),
mad AS (
  SELECT m.host, median(abs(m.requests - d.median_requests)) AS mad
  FROM minutes m JOIN med d USING (host) GROUP BY m.host)
SELECT m.window_start, m.host, m.requests, d.median_requests,
  (m.requests - d.median_requests) / (1.4826 * a.mad) AS score
FROM minutes m JOIN med d USING (host) JOIN mad a USING (host)
WHERE a.mad > 0 AND abs((m.requests - d.median_requests) / (1.4826 * a.mad)) > 4
"""

COUNTRY_SUCCESSES_FILLED_SQL = _T + """
, counts AS (
  SELECT event_sec // 60 * 60 AS m, country, count(*) AS success_count FROM typed_log
  WHERE status BETWEEN 200 AND 299 GROUP BY ALL),
spans AS (SELECT country, min(m) AS lo, max(m) AS hi FROM counts GROUP BY country),
grid AS (SELECT country, unnest(range(lo, hi + 1, 60)) AS m FROM spans)
SELECT to_timestamp(g.m) AS window_start, g.country, coalesce(c.success_count, 0) AS success_count
FROM grid g LEFT JOIN counts c ON g.m = c.m AND g.country IS NOT DISTINCT FROM c.country
"""

ALERT_DIGEST_HOURLY_SQL = _T + """
, cw AS (
  SELECT s, client_ip FROM (SELECT client_ip, event_sec - i AS s FROM typed_log, range(20) r(i))
  GROUP BY s, client_ip HAVING count(*) > 10),
hw AS (
  SELECT s, host FROM (SELECT host, event_sec - i AS s FROM typed_log, range(30) r(i)
    WHERE status BETWEEN 400 AND 499)
  GROUP BY s, host HAVING count(*) > 15),
alerts AS (
  SELECT s // 3600 * 3600 AS h, 'client' AS kind, coalesce('k' || client_ip, 'n') AS k FROM cw
  UNION ALL
  SELECT s // 3600 * 3600 AS h, 'host' AS kind, coalesce('k' || host, 'n') AS k FROM hw)
SELECT to_timestamp(h) AS hour_start,
  count(*) FILTER (WHERE kind = 'client') AS client_windows,
  count(DISTINCT k) FILTER (WHERE kind = 'client') AS alerted_clients,
  count(*) FILTER (WHERE kind = 'host') AS host_windows,
  count(DISTINCT k) FILTER (WHERE kind = 'host') AS alerted_hosts
FROM alerts GROUP BY h
"""

PAGE_USAGE_SQL = records.typed_log_cte(records.MESSAGE_TEXT_SQL, 'topic, "partition", "offset", _txt') + """,
pages AS (
  SELECT DISTINCT ON (topic, "partition", "offset") host, client_ip, status, _txt->>'$.path' AS path,
    regexp_extract(_txt->>'$.bytes_sent', '^[0-9]{1,15}$') AS sent
  FROM typed_log)
SELECT host, split_part(path, '?', 1) AS page, count(*) AS requests, count(DISTINCT client_ip) AS clients,
  count(*) FILTER (WHERE status = 404) AS not_found,
  CAST(coalesce(sum(TRY_CAST(sent AS BIGINT)), 0) AS BIGINT) AS bytes_sent
FROM pages WHERE path IS NOT NULL GROUP BY ALL
"""
