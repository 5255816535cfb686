"""Laws and accuracy bounds of jobs whose result is not fixed by SQL alone."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from accessflow.operators import archive, reports
from accessflow.plans import jobs
from accessflow.sources import tables


def test_quarantine_and_typed_partition_the_topic(spark, sf001):
    typed = jobs.parse_records(spark, sf001).count()
    quarantined = jobs.quarantine_records(spark, sf001).count()
    assert typed + quarantined == tables.log_messages(spark, sf001).count()


def test_latency_quantiles_rank_error(spark, sf001):
    typed = jobs.typed_messages(spark, sf001).where(F.col("request_time").isNotNull())
    approx = {(r.window_start, r.host): r for r in jobs.latency_quantiles(spark, sf001).collect()}
    groups = (
        typed.groupBy(F.window("event_time", "300 seconds").start.alias("w"), "host")
        .agg(F.sort_array(F.collect_list(F.col("request_time").cast("double"))).alias("v"))
        .collect()
    )
    for g in groups:
        row = approx[(g.w, g.host)]
        n = len(g.v)
        assert row.timed == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == got]
            assert any(abs(r - rank) <= tol for r in ranks)
        assert row.p50 <= row.p95 <= row.p99


def test_distinct_clients_error_bound(spark, sf001):
    typed = jobs.typed_messages(spark, sf001)
    exact = (
        typed.groupBy(F.window("event_time", "60 seconds").start.alias("window_start"), "host")
        .agg(F.count_distinct("client_ip").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    joined = jobs.distinct_clients_approx(spark, sf001).join(
        exact, ["window_start", "host"]
    ).collect()
    ok = sum(
        1 for r in joined
        if (abs(r.clients - r.exact) <= 1 if r.exact < 20 else abs(r.clients - r.exact) <= 0.05 * r.exact)
    )
    assert ok >= 0.95 * len(joined)
    assert all(r.clients <= r.rows and (r.exact == 0 or r.clients >= 1) for r in joined)


def test_heavy_hitters_bounds(spark, sf001):
    typed = jobs.typed_messages(spark, sf001).where(F.col("client_ip").isNotNull())
    n = typed.count()
    exact = {r.client_ip: r[1] for r in typed.groupBy("client_ip").count().collect()}
    got = {r.client_ip: r.est_requests for r in jobs.heavy_hitter_clients(spark, sf001).collect()}
    assert {c for c, k in exact.items() if k >= 0.005 * n} <= set(got)
    assert all(exact[c] >= 0.004 * n and abs(v - exact[c]) <= 0.001 * n for c, v in got.items())


def test_archive_merge_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="archive-test-")
    docs = jobs.raw_archive_load(spark, sf001)
    first = archive.merge_into_archive(spark, root, docs)
    second = archive.merge_into_archive(spark, root, docs)
    a = spark.read.parquet(first).select("doc_id", "doc")
    b = spark.read.parquet(second).select("doc_id", "doc")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    merged = jobs.archive_merge(spark, sf001)
    assert merged.count() == merged.select("doc_id").distinct().count()


def test_archive_coverage_law(spark, sf001):
    for r in jobs.archive_coverage(spark, sf001).collect():
        assert r.documents + r.missing == r.max_offset - r.min_offset + 1


def test_threshold_calibration_law(spark, sf001):
    for r in jobs.burst_threshold_calibration(spark, sf001).collect():
        assert r.alerting <= 0.01 * r.groups


def test_landed_lines_split_exactly(spark, sf001):
    ingested = jobs.landed_files_ingest(spark, sf001).count()
    rejected = jobs.landed_bad_lines(spark, sf001).count()
    assert ingested + rejected == tables.landed_lines(spark, sf001).count()


def test_abuse_model_holdout_auc(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    row = jobs.abusive_client_model_auc(spark, base).first()
    assert row.test_clients > 0 and row.auc >= 0.75
    scores = jobs.abusive_client_model(spark, base)
    assert scores.where((F.col("abuse_score") < 0) | (F.col("abuse_score") > 1)).count() == 0
    assert scores.count() == scores.select("client_ip").distinct().count()


def test_behaviour_clusters_cover_every_client(spark, sf001):
    clusters = jobs.client_behavior_clusters(spark, sf001)
    clients = jobs.typed_messages(spark, sf001).where(F.col("client_ip").isNotNull())
    assert clusters.count() == clients.select("client_ip").distinct().count()
    assert clusters.where(F.col("behaviour").isNull()).count() == 0


def test_country_filled_has_no_gaps(spark, sf001):
    filled = jobs.country_successes_filled(spark, sf001)
    spans = filled.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.max(F.unix_seconds("window_start")) - F.min(F.unix_seconds("window_start"))) / 60 + 1).alias("span"),
    )
    assert spans.where(F.col("n") != F.col("span")).count() == 0


def test_landed_backfill_skips_published_files(spark, sf001):
    from accessflow.plans import outputs

    root = tempfile.mkdtemp(prefix="backfill-test-")
    lines = tables.landed_lines(spark, sf001)
    folder, ledger = os.path.join(root, "topic"), os.path.join(root, "ledger")
    files = lines.select("path").distinct().count()
    assert outputs.publish_landed_files(spark, lines, folder, ledger) == files
    assert outputs.publish_landed_files(spark, lines, folder, ledger) == 0
    published = spark.read.parquet(folder)
    assert published.select("partition", "offset").distinct().count() == published.count()
    assert published.count() == jobs.landed_files_ingest(spark, sf001).count()
    assert published.where(F.col("key").isNotNull()).count() == 0


def test_restart_offsets_json(spark, sf001):
    import json

    from accessflow.plans import outputs

    resume = jobs.consumer_restart_backlog(spark, sf001)
    offsets = json.loads(outputs.kafka_starting_offsets(resume, "burst-monitor"))
    rows = resume.where(F.col("group_id") == "burst-monitor").collect()
    assert sum(len(v) for v in offsets.values()) == len(rows)
    assert all(offsets[r.topic][str(r.partition)] == r.resume_offset for r in rows)


def test_watermark_simulation_independent_of_plan(spark, sf001):
    from accessflow.operators import records, reports

    typed = records.typed_log(tables.log_messages(spark, sf001), keep=("timestamp",))
    a = reports.watermark_drop_count(typed)
    b = reports.watermark_drop_count(typed, slice_s=900)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    late = a.agg(F.sum("too_late")).first()[0]
    assert late > 0
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert reports.watermark_drop_count(typed).agg(F.sum("too_late")).first()[0] == late
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_typed_log_table_rerun_replaces_partitions(spark, sf0001):
    from accessflow.operators import records

    path = os.path.join(tempfile.mkdtemp(prefix="typed-table-"), "typed")
    table = jobs.typed_log_table(spark, sf0001)
    records.write_typed_log_table(table, path)
    records.write_typed_log_table(table, path)
    stored = spark.read.parquet(path)
    assert stored.count() == table.count()
    assert stored.select("topic", "partition", "offset").distinct().count() == stored.count()


def test_distinct_clients_large_groups(spark):
    # Made-up traffic: hosts with 200 to 20,000 distinct clients in one minute.
    t0 = 1704067200
    sizes = [200, 2000, 20000]
    frames = [
        spark.range(n * 2).select(
            F.lit(f"host-{n}").alias("host"),
            F.concat(F.lit("10.0."), (F.col("id") % n).cast("string")).alias("client_ip"),
            F.timestamp_seconds(F.lit(t0) + F.col("id") % 60).alias("event_time"),
        )
        for n in sizes
    ]
    typed = frames[0].unionByName(frames[1]).unionByName(frames[2])
    got = {r.host: r.clients for r in reports.distinct_clients_approx(typed).collect()}
    for n in sizes:
        assert abs(got[f"host-{n}"] - n) <= 0.05 * n


def test_latency_quantiles_large_group(spark):
    # Made-up latencies: 50,000 distinct values in one host window.
    t0 = 1704067200
    n = 50000
    typed = spark.range(n).select(
        F.lit("h").alias("host"),
        ((F.col("id") * 7919) % n).cast("float").alias("request_time"),
        F.timestamp_seconds(F.lit(t0) + F.col("id") % 300).alias("event_time"),
    )
    row = reports.latency_quantiles(typed).first()
    assert row.timed == n
    for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        rank = math.ceil(q * n)
        assert abs((got + 1) - rank) <= 0.01 * n


def test_landing_reader_keeps_lines_and_numbers(spark):
    from accessflow.operators import landed
    from accessflow.sources import landing

    # Made-up files: a byte-order mark, CRLF endings, a blank line, a cut-off
    # last line without a line feed and an undecodable byte.
    root = tempfile.mkdtemp(prefix="landing-test-")
    os.makedirs(os.path.join(root, "dt=2026-05-04", "hr=00"))
    good = '{"client_ip": "10.0.0.1", "@timestamp": "1777852940.5", "status": "200"}'
    files = {
        "dt=2026-05-04/hr=00/a.jsonl": ("\ufeff" + good + "\r\n\r\n" + good + "\r\n").encode("utf-8"),
        "dt=2026-05-04/hr=00/b.jsonl": (good + "\n" + good[:20]).encode("utf-8") + b"\n\xff\n",
    }
    for rel, data in files.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    lines = landing.read_landing(spark, root)
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("a.jsonl", 1, "\ufeff" + good + "\r"),
        ("a.jsonl", 2, "\r"),
        ("a.jsonl", 3, good + "\r"),
        ("b.jsonl", 1, good),
        ("b.jsonl", 2, good[:20]),
        ("b.jsonl", 3, "\ufffd"),
    ]
    reasons = {
        (os.path.basename(r.path), r.line_no): r.reason for r in landed.landed_bad_lines(lines).collect()
    }
    assert reasons == {("a.jsonl", 2): "blank", ("b.jsonl", 2): "not_object", ("b.jsonl", 3): "not_object"}
    assert landed.landed_files_ingest(lines).count() == 3


def test_landed_files_are_read_in_splits(spark):
    from accessflow.sources import landing
    from accessflow.streaming import landed as stream_landed

    # Made-up files, with and without a byte-order mark and a last line feed.
    root = tempfile.mkdtemp(prefix="landing-splits-")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    files = {}
    endings = [("a", "\ufeff", "\n"), ("b", "\ufeff", ""), ("c", "", "\n"), ("d", "", ""), ("e f", "\ufeff\ufeff", "\n\n")]
    for name, mark, end in endings:
        files[f"{name}.jsonl"] = mark + "\n".join(f"{name} é {i}" + "x" * (i % 50) for i in range(2_000)) + end
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode("utf-8"))
    expected = {
        (name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    }
    # Small splits, and files too large to be read as one value.
    limits = ("spark.sql.files.maxPartitionBytes", "spark.sql.sources.binaryFile.maxLength")
    before = {setting: spark.conf.get(setting) for setting in limits}
    for setting in limits:
        spark.conf.set(setting, "10000")
    try:
        lines = landing.read_landing(spark, folder)
        assert lines.select("path").distinct().count() == len(files)
        rows = lines.collect()
        stream_landed.start_landed_ingest(
            spark, folder, os.path.join(root, "out"), os.path.join(root, "checkpoint"), max_files_per_trigger=2
        ).awaitTermination()
        assert spark.read.text(folder).rdd.getNumPartitions() > 3 * len(files)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    name = lambda path: os.path.basename(path).replace("%20", " ")
    assert len(rows) == len(expected) and {(name(r.path), r.line_no, r.line) for r in rows} == expected
    rejected = spark.read.parquet(os.path.join(root, "out", "rejected")).collect()
    assert len(rejected) == len(expected) and {(name(r.path), r.line_no, r.line) for r in rejected} == expected


def test_backfill_leaves_the_topic_readable(spark, sf0001):
    from accessflow.operators import archive
    from accessflow.plans import outputs
    from accessflow.sources import topic

    root = tempfile.mkdtemp(prefix="backfill-test-")
    folder, ledger = os.path.join(root, "topic"), os.path.join(root, "ledger")
    old = tables.log_messages(spark, sf0001).dropDuplicates(["topic", "partition", "offset"])
    topic.publish_file_topic(old, folder)
    lines = tables.landed_lines(spark, sf0001)
    first = lines.select("path").distinct().orderBy("path").limit(1)
    outputs.publish_landed_files(spark, lines.join(first, "path"), folder, ledger)
    outputs.publish_landed_files(spark, lines, folder, ledger)
    usable = jobs.landed_files_to_topic(spark, sf0001).count()
    query = (
        topic.read_file_topic_stream(spark, folder)
        .writeStream.format("memory").queryName("backfilled")
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("backfilled").count() == old.count() + usable
    documents = archive.archive_documents(spark.table("backfilled")).count()
    assert documents == archive.archive_documents(old).count() + usable


def test_repeated_merge_changes_nothing(spark, sf0001):
    from accessflow.operators import archive

    root = tempfile.mkdtemp(prefix="archive-test-")
    docs = jobs.raw_archive_load(spark, sf0001)
    first = spark.read.parquet(archive.merge_into_archive(spark, root, docs))
    second = spark.read.parquet(archive.merge_into_archive(spark, root, docs))
    assert first.exceptAll(second).count() == 0 == second.exceptAll(first).count()


def test_later_part_of_an_hour_joins_the_earlier(spark, sf0001):
    from accessflow.operators import records

    path = os.path.join(tempfile.mkdtemp(prefix="typed-table-"), "typed")
    table = jobs.typed_log_table(spark, sf0001)
    for part in (0, 1):
        records.write_typed_log_table(table.where(F.col("offset") % 2 == part), path)
    stored = spark.read.parquet(path).select(*table.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, table.collect()))


def test_history_recompute_counts_every_position_once(spark, sf0001):
    results = jobs.history_recompute(spark, sf0001)
    snapshot = jobs.archive_snapshot_merge(spark, sf0001)
    held = tables.raw_archive(spark, sf0001).select("doc_id").union(jobs.raw_archive_load(spark, sf0001).select("doc_id"))
    assert snapshot.count() == held.distinct().count() == snapshot.select("doc_id").distinct().count()
    from accessflow.operators import records

    successes = records.typed_documents(snapshot).where(F.col("status").between(200, 299)).count()
    counted = results.where("monitor = 'country_successes'").agg(F.sum("measure")).first()[0]
    assert counted == successes > 0
    assert results.select("monitor").distinct().count() == 4


def test_incident_clients_add_up(spark, sf001):
    clients = jobs.host_incident_clients(spark, sf001)
    incidents = jobs.host_error_episodes(spark, sf001)
    per = clients.groupBy("host", "incident_start").agg(F.sum("error_share").alias("share"), F.sum("errors").alias("n"))
    assert per.count() == incidents.count() > 0
    assert per.where((F.abs(F.col("share") - 1) > 1e-9) | (F.col("n") < 16)).count() == 0
    errors = jobs.typed_messages(spark, sf001).where(F.col("status").between(400, 499)).alias("e")
    inside = F.expr("e.host <=> i.host and e.event_time >= incident_start and e.event_time < incident_end")
    assert clients.agg(F.sum("errors")).first()[0] == errors.join(incidents.alias("i"), inside).count()
