"""Monitor semantics on hand-made messages (all values made up)."""

from pyspark.sql import functions as F

from accessflow.operators import monitors, records
from messages import T, messages, record


def typed(spark, values):
    return records.parse_records(messages(spark, values))


def starts(df):
    return sorted(int(r.window_start.timestamp()) for r in df.collect())


def test_threshold_is_strict(spark):
    assert monitors.client_bursts(typed(spark, [record()] * 10)).count() == 0
    out = monitors.client_bursts(typed(spark, [record()] * 11))
    assert starts(out) == list(range(T - 19, T + 1))
    assert {r.request_count for r in out.collect()} == {11}


def test_fraction_truncated_and_window_bounds(spark):
    near = [record()] * 10 + [record(ts=f"{T + 19}.9999999")]
    assert starts(monitors.client_bursts(typed(spark, near))) == [T]
    edge = [record()] * 10 + [record(ts=str(T + 20))]
    assert monitors.client_bursts(typed(spark, edge)).count() == 0


def test_null_client_is_a_group(spark):
    out = monitors.client_bursts(typed(spark, [record(client_ip=None)] * 11))
    rows = out.collect()
    assert len(rows) == 20 and all(r.client_ip is None for r in rows)
    payload = monitors.client_burst_payloads(out).first().payload
    assert '"client_ip"' not in payload


def test_host_errors_threshold(spark):
    assert monitors.host_error_bursts(typed(spark, [record(status="404")] * 15)).count() == 0
    assert monitors.host_error_bursts(typed(spark, [record(status="404")] * 16)).count() == 30


def test_status_classes(spark):
    codes = ["199", "200", "299", "300", "399", "400", "499", "500"]
    t = typed(spark, [record(status=c, client_ip=str(i)) for i, c in enumerate(codes)])
    assert t.where(monitors.status_between(200, 299)).count() == 2
    assert t.where(monitors.status_between(400, 499)).count() == 2


def test_country_minutes_without_zero_fill(spark):
    t = typed(spark, [record(ts=f"{T + 59}.9"), record(ts=str(T + 60)), record(ts=str(T + 180))])
    out = monitors.country_successes(t)
    assert starts(out) == [T, T + 60, T + 180]
    assert {r.success_count for r in out.collect()} == {1}


def test_latency_mean_of_float32(spark):
    t = typed(spark, [record(request_time="0.28"), record(request_time="0.10"), record(request_time="x")])
    assert monitors.host_latency(t).first().mean_request_time == 0.1900000013411045
    only_bad = typed(spark, [record(request_time="x")])
    assert monitors.host_latency(only_bad).first().mean_request_time is None


def test_payload_format_ignores_session_zone(spark):
    t = typed(spark, [record(client_ip="10.1.2.3")] * 11)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        payloads = monitors.client_burst_payloads(monitors.client_bursts(t))
        first = payloads.orderBy("window_start").first().payload
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first == (
        '{"window":{"start":"2023-12-31T23:59:41.000Z","end":"2024-01-01T00:00:01.000Z"},'
        '"client_ip":"10.1.2.3","count":11}'
    )


def test_pane_counts_equal_window_counts(spark, sf0001):
    from accessflow.plans import jobs

    t = jobs.typed_messages(spark, sf0001)
    a = monitors.client_window_counts(t)
    b = monitors.client_window_counts(t, panes=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    total = a.agg(F.sum("request_count")).first()[0]
    assert total == 20 * t.count()


def test_same_results_without_ansi_and_in_another_zone(spark, sf0001):
    from oracle import assert_same

    from accessflow.plans import jobs

    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(jobs.parse_records(spark, sf0001), records.PARSE_RECORDS_SQL, sf0001)
        assert_same(jobs.client_bursts(spark, sf0001), monitors.CLIENT_BURSTS_SQL, sf0001)
        assert_same(jobs.host_latency(spark, sf0001), monitors.HOST_LATENCY_SQL, sf0001)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
