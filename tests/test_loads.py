"""Laws of the hourly loads of the typed log table."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from accessflow.operators import loads, records


def stored_files(path):
    found = {}
    for folder, _, names in os.walk(path):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if "part-" in n}
    return found


def test_loads_one_by_one(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="loads-test-"), "typed")
    hours = [r.h for r in messages.select(F.date_trunc("hour", "timestamp").alias("h")).distinct().sort("h").collect()]
    # The first hours one by one, half of another, all of it, and then the rest at once.
    cut = F.date_trunc("hour", "timestamp")
    parts = [messages.where(cut == h) for h in hours[:2]]
    parts += [messages.where((cut == hours[2]) & (F.col("offset") % 2 == 0)), messages.where(cut == hours[2])]
    before = {}
    for part in [*parts, messages.where(cut > hours[2])]:
        held = spark.read.parquet(path).collect() if before else []
        loads.add_loads(part, path)
        now = spark.read.parquet(path)
        assert set(held) <= set(now.collect())
        after = stored_files(path)
        assert after != before
        before = after
    report = sorted(loads.loads_report(spark, path).collect())

    loads.add_loads(messages, path)
    loads.add_loads(parts[0], path)
    assert stored_files(path) == before
    assert sorted(loads.loads_report(spark, path).collect()) == report

    want = records.typed_log_table(messages)
    got = spark.read.schema(want.schema).parquet(path).select(*want.columns)
    assert Counter(got.collect()) == Counter(want.collect())
