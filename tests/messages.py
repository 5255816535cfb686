"""Builders for small hand-made topic messages used by the tests (all made up)."""

from __future__ import annotations

import datetime as dt
import json

T = 1704067200  # 2024-01-01T00:00:00Z

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def record(**fields) -> bytes:
    base = {
        "server": "s_v1",
        "client_ip": "192.0.2.1",
        "method": "GET",
        "status": "200",
        "request_time": "0.10",
        "host": "api_1.example.com",
        "country": "US",
        "@timestamp": str(T),
    }
    for k, v in fields.items():
        k = "@timestamp" if k == "ts" else k
        if v is _MISSING:
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base).encode("utf-8")


class _Missing:
    pass


_MISSING = _Missing()
MISSING = _MISSING


def messages(spark, values, start_offset=0, partition=0, topic="weblog.access"):
    rows = []
    for i, v in enumerate(values):
        ts = dt.datetime.fromtimestamp(T + i, tz=dt.timezone.utc)
        rows.append((None, bytearray(v) if v is not None else None, topic, partition, start_offset + i, ts))
    return spark.createDataFrame(rows, SCHEMA)
