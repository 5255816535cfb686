"""Typing rules of the wire record, on hand-made messages (all values made up)."""

import json

from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records
from messages import MISSING, T, messages, record


def typed_rows(spark, values):
    return records.parse_records(messages(spark, values)).orderBy("offset").collect()


def test_status_forms(spark):
    values = [
        record(status="404.0"),
        record(status=" 404 "),
        json.dumps({"status": 404, "@timestamp": str(T)}).encode(),
        record(status="x"),
        record(status="-"),
        record(status=""),
        record(status=MISSING),
        record(status="+201"),
    ]
    assert [r.status for r in typed_rows(spark, values)] == [404, 404, 404, None, None, None, None, 201]


def test_event_time_truncates_and_rejects(spark):
    values = [
        record(ts=f"{T}.9999999"),
        record(ts=str(T)),
        json.dumps({"@timestamp": T + 0.75}).encode(),
        record(ts="x"),
        record(ts="1.7e9"),
        record(ts="1704067200123"),
        record(ts=MISSING),
        record(ts=None),
        record(ts="2026-05-04T12:00:00Z"),
        record(ts="NaN"),
    ]
    rows = typed_rows(spark, values)
    assert len(rows) == 3
    assert {int(r.event_time.timestamp()) for r in rows} == {T}


def test_request_time_float32(spark):
    values = [record(request_time="0.28"), record(request_time="n/a"), record(request_time=0.5)]
    rows = typed_rows(spark, values)
    import numpy as np

    assert rows[0].request_time == float(np.float32(0.28))
    assert rows[1].request_time is None
    assert rows[2].request_time == 0.5


def test_text_fields_kept_exactly(spark):
    rows = typed_rows(spark, [record(host="API_1.example.com ", country="us", client_ip=None)])
    assert rows[0].host == "API_1.example.com "
    assert rows[0].country == "us"
    assert rows[0].client_ip is None


def test_quarantine_reasons_and_partition(spark):
    # Deliberately broken values, made up for this test.
    values = [
        b"{oops",
        b"",
        None,
        b"[1, 2]",
        b'"text"',
        b"\xff\xfe",
        b"plain text",
        record(ts="x"),
        record(),
        b"  " + record() + b"\n",
        record() + b" trailing",
    ]
    df = messages(spark, values)
    q = {r.offset: r.reason for r in records.quarantine_records(df).collect()}
    typed = {r.offset for r in records.parse_records(df).collect()}
    assert q == {
        0: "not_object",
        1: "null_value",
        2: "null_value",
        3: "not_object",
        4: "not_object",
        5: "bad_utf8",
        6: "not_object",
        7: "no_event_time",
        10: "not_object",
    }
    assert typed == {8, 9}
    assert not (set(q) & typed) and len(q) + len(typed) == len(values)


def test_encode_round_trip(spark):
    values = [
        record(),
        record(status="404.0", request_time="0.0001", host=None),
        record(request_time="123456789.5", client_ip="2001:db8::1", country="FR"),
        record(method="café \"quoted\"", ts=f"{T}.5"),
    ]
    typed = records.parse_records(messages(spark, values))
    encoded = records.encode_wire_records(typed)
    back = records.parse_records(encoded.select("*", F.lit(None).cast("binary").alias("key")))
    cols = list(records.POSITION_COLUMNS) + list(records.TYPED_COLUMNS)
    assert sorted(map(tuple, typed.select(cols).collect())) == sorted(
        map(tuple, back.select(cols).collect())
    )
    first = json.loads(encoded.orderBy("offset").first().value.decode())
    assert list(first) == [
        "server", "client_ip", "method", "status", "request_time", "host", "country", "@timestamp"
    ]
    assert all(isinstance(v, str) for v in first.values())


def test_typed_log_table_collapses_redeliveries(spark):
    df = messages(spark, [record(), record()])
    doubled = df.unionByName(df)
    out = records.typed_log_table(doubled).collect()
    assert len(out) == 2
    assert {(r.event_date.isoformat(), r.event_hour) for r in out} == {("2024-01-01", 0)}


def test_concatenated_objects_are_not_one_object(spark):
    # Made-up values: a second object, a stray brace or text after the first object.
    base = record().decode()
    values = [
        (base + " " + base).encode(),
        (base + "}").encode(),
        (base + ' "x" ' + base).encode(),
        record(path="/a}{b?q={1}"),
    ]
    df = messages(spark, values)
    reasons = {r.offset: r.reason for r in records.quarantine_records(df).collect()}
    assert reasons == {0: "not_object", 1: "not_object", 2: "not_object"}
    assert records.parse_records(df).count() == 1


def test_exactly_one_object_at_any_depth(spark):
    # Made-up values: deep nesting, repeated names, and text after the first object.
    deep = '{"a":' * 12 + "1" + "}" * 12
    base = f'{{"@timestamp":"{T}","x":{deep}}}'
    good = [base, f'{{"status":"1","status":"404","@timestamp":{T}}}', f' {base}\n', f'{{"a":"}}{{","@timestamp":"{T}"}}']
    bad = [base + base, base + " {{}", base + "]", base + "],[" + base, base + "}", base + "," + base, f"[{base}]"]
    bad += [f"{{'@timestamp':'{T}'}}", f'{{"@timestamp":{T},"a":01}}', f'{{"@timestamp":{T},"a":1-2}}']
    df = messages(spark, [v.encode() for v in good + bad])
    assert sorted(r.offset for r in records.parse_records(df).collect()) == list(range(len(good)))
    reasons = {r.offset: r.reason for r in records.quarantine_records(df).collect()}
    assert reasons == {i: "not_object" for i in range(len(good), len(good + bad))}


def test_bare_numbers_count_as_their_text(spark):
    values = [
        f'{{"host":1.50,"country":2.0,"server":1e2,"status":4.04e2,"request_time":-0.50,"@timestamp":{T}.123456}}',
        f'{{"host":"a\\": 5, b","client_ip":12345678901234567890123,"status":404.9,"@timestamp": {T} }}',
        '{"@timestamp":1e5}',
    ]
    first, second = typed_rows(spark, [v.encode() for v in values])
    assert (first.host, first.country, first.server, first.status, first.request_time) == ("1.50", "2.0", "1e2", None, -0.5)
    assert (second.host, second.client_ip, second.status) == ('a": 5, b', "12345678901234567890123", 404)
    assert {int(r.event_time.timestamp()) for r in (first, second)} == {T}


def test_extreme_floats_survive_the_round_trip(spark):
    times = ["1e30", "1.2e-19", "1e-45", "3.4028235e38", "-0.0", "16777217", "0.1", "1e39", "1e-60"]
    typed = records.parse_records(messages(spark, [record(request_time=t) for t in times]))
    encoded = records.encode_wire_records(typed).select("*", F.lit(None).cast("binary").alias("key"))
    before, after = (
        [r.request_time for r in df.orderBy("offset").collect()] for df in (typed, records.parse_records(encoded))
    )
    assert str(before) == str(after)
    assert before[7] is None and None not in before[:7]


def test_flat_objects_are_told_from_texts_that_go_on(spark):
    good = ['{"a":"b"}', ' {"a" : "}{ 1, 2" , "b":null}\n', '{"a":"\\"}"}', "{}", '{"a":1}', '{"a":{"b":[1,{}]}}', '{"a":"1,2"}']
    bad = ['{"a":"b"}"c"', '{"a":"b"}{}', '{"a":"b"} x', '{"a":"b"}}', '{"a":01}', '{"a":"b"', '{"a":"b"},', '{"a":"b"}"}', '["{}"]']
    found = records.decode_messages(messages(spark, [t.encode() for t in [*good, *bad]])).select("offset", "reason")
    is_object = {r.offset: r.reason == "no_event_time" for r in found.collect()}
    assert [is_object[i] for i in range(len(good + bad))] == [True] * len(good) + [False] * len(bad)


def test_plain_records_skip_the_costly_checks_and_read_the_same(spark):
    plain = ['{"host": "a", "bytes_sent": 52422}', '{"host":"\\"}, 1","n":-1.5e3}', '{"status": "404", "a": 0, "b": "é"}']
    other = [
        '{"host": 1.50}', '{"ho\\u0073t": 1.50}', '{"host": "a", "host": 1.50}', '{"a": 01}', '{"a": 1}{}', '{"a": 1,}',
        '{"a": {"b": 1}}', '{1: 2}', '{"a": 1 2}', '{"a": "b"} x', '["a"]', "",
    ]
    texts = spark.createDataFrame(list(enumerate([*plain, *other])), "i int, text string")
    text = F.col("text")
    is_plain = wire.is_plain_record(text)
    record, full = wire.wire_record(text, plain=is_plain), wire.wire_record(text)
    rows = texts.select(
        is_plain.alias("plain"),
        (record["host"].eqNullSafe(full["host"]) & record["status"].eqNullSafe(full["status"])).alias("same"),
        (wire.is_one_object(text, record, is_plain) == wire.is_one_object(text, full)).alias("same_object"),
    )
    found = rows.orderBy("i").collect()
    assert [r.plain for r in found] == [True] * len(plain) + [False] * len(other)
    assert all(r.same and r.same_object for r in found)
