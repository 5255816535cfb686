"""Batch jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls.  Each one reads the tables it
needs, applies library operators and returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessflow.operators import (
    archive,
    archive_blocks,
    behaviour,
    changelog,
    delays,
    episodes,
    landed,
    loads,
    monitors,
    quality,
    records,
    reports,
)
from accessflow.plans import outputs, workspace
from accessflow.sources import tables


def _table_of(spark: SparkSession, base_dir: str, job: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the job's table, in place of what an earlier run wrote; returns the table."""
    path = workspace.job_folder(spark, job, base_dir)
    outputs.write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def typed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed log of the input topic (shared input of the monitors and reports)."""
    return records.parse_records(tables.log_messages(spark, base_dir))


def parse_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable topic message as a typed log record with its position."""
    return typed_messages(spark, base_dir)


def quarantine_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the topic messages the monitors cannot use to a table, with the reason; returns the table."""
    unusable = records.quarantine_records(tables.log_messages(spark, base_dir))
    return _table_of(spark, base_dir, "quarantine_records", unusable)


def typed_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed log, a row per topic position, as a table by event date and hour; returns the table."""
    typed = records.typed_log_table(tables.log_messages(spark, base_dir))
    path = workspace.job_folder(spark, "typed_log_table", base_dir)
    records.write_typed_log_table(typed, path)
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def typed_log_hourly_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the topic's messages to the typed log table in hourly loads; returns what each load added to which hour."""
    path = workspace.job_folder(spark, "typed_log_hourly_loads", base_dir)
    loads.add_loads(tables.log_messages(spark, base_dir), path)
    return loads.loads_report(spark, path)


def encode_wire_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log records re-encoded as wire messages for replay."""
    return records.encode_wire_records(typed_messages(spark, base_dir))


def client_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with more than 10 requests in a 20 s window hopping by 1 s."""
    return monitors.client_bursts(typed_messages(spark, base_dir))


def client_bursts_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client bursts from per-second request counts, for traffic in which clients repeat within a second."""
    return monitors.client_bursts(typed_messages(spark, base_dir), panes=True)


def client_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per client in every 20 s window hopping by 1 s."""
    return monitors.client_window_counts(typed_messages(spark, base_dir))


def host_error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts with more than 15 4xx responses in a 30 s window hopping by 1 s."""
    return monitors.host_error_bursts(typed_messages(spark, base_dir))


def country_successes(spark: SparkSession, base_dir: str) -> DataFrame:
    """2xx responses per country per minute."""
    return monitors.country_successes(typed_messages(spark, base_dir))


def host_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean response time per host per minute."""
    return monitors.host_latency(typed_messages(spark, base_dir))


def client_burst_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish burst alerts as the JSON payloads of the alert topic; returns what was published."""
    payloads = monitors.client_burst_payloads(client_bursts(spark, base_dir))
    return _table_of(spark, base_dir, "client_burst_payloads", payloads)


def _monitored_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the burst monitors look at, written once for jobs that need it twice."""
    return workspace.materialize(typed_messages(spark, base_dir).select("host", "client_ip", "status", "event_time"))


def _typed_with_broker_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.typed_log(tables.log_messages(spark, base_dir), keep=("timestamp",))


def burst_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client burst windows merged into episodes for alert review."""
    return episodes.burst_episodes(client_bursts(spark, base_dir))


def host_error_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host 4xx-burst windows merged into incidents."""
    return episodes.host_error_episodes(host_error_bursts(spark, base_dir))


def alert_digest_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly count of alert windows and alerted clients and hosts."""
    typed = _monitored_fields(spark, base_dir)
    return reports.alert_digest_hourly(monitors.client_bursts(typed), monitors.host_error_bursts(typed))


def alert_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each client burst and host error episode crossed its threshold, and when it could first be reported."""
    typed = _typed_with_broker_time(spark, base_dir).select("client_ip", "host", "status", "event_time", "timestamp")
    return delays.alert_delay(workspace.materialize(typed))


def client_host_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts touched, requests and 4xx per client per hour, to spot scanners."""
    return reports.client_host_fanout(typed_messages(spark, base_dir))


def client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client sessions split at 30 minutes of silence."""
    return episodes.client_sessions(typed_messages(spark, base_dir))


def lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records reach the topic, per event hour."""
    return reports.lateness_profile(_typed_with_broker_time(spark, base_dir))


def watermark_drop_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a 60 s watermark would drop in arrival order, per event hour."""
    times = _typed_with_broker_time(spark, base_dir).select("timestamp", "partition", "offset", "event_time")
    return reports.watermark_drop_count(workspace.materialize(times))


def schema_drift_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level fields seen in raw records, with counts and first and last sighting."""
    return quality.schema_drift_fields(tables.log_messages(spark, base_dir))


def invalid_record_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable messages and fields per broker hour and reason."""
    return quality.invalid_record_summary(tables.log_messages(spark, base_dir))


def changelog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current value of every window and key of the result topics to a table; returns the table."""
    latest = changelog.changelog_latest(tables.result_messages(spark, base_dir))
    return _table_of(spark, base_dir, "changelog_latest", latest)


def _topic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.archive_documents(tables.log_messages(spark, base_dir))


def raw_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the topic's documents to the archive, one per topic position, and all else to a quarantine; returns the archive."""
    run = workspace.job_folder(spark, "raw_archive_load", base_dir)
    decoded = records.decode_messages(tables.log_messages(spark, base_dir))
    decoded = workspace.materialize(decoded.select(*records.POSITION_COLUMNS, "value", "reason"))
    # Objects without an event time are archived like any other.
    rest = decoded.where("reason != 'no_event_time'")
    outputs.write_table(records.quarantined(rest), f"{run}/quarantine", ["reason"])
    snapshot = outputs.write_archive(spark, f"{run}/archive", archive.decoded_documents(decoded))
    return spark.read.parquet(snapshot).select("doc_id", "doc")


def archive_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct documents in the raw archive."""
    return archive.archive_count(tables.raw_archive(spark, base_dir))


def archive_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the topic's documents into the raw archive's table; returns the table."""
    merged = archive.archive_merge(tables.raw_archive(spark, base_dir), _topic_documents(spark, base_dir))
    return _table_of(spark, base_dir, "archive_merge", merged)


def archive_offset_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the topic's documents into an archive kept in blocks of offsets; returns what each block holds and gained."""
    root = workspace.job_folder(spark, "archive_offset_blocks", base_dir)
    if archive.latest_snapshot(spark, f"{root}/manifest") is None:
        archive_blocks.start_blocks(tables.raw_archive(spark, base_dir), root)
    archive_blocks.merge_into_blocks(spark, root, _topic_documents(spark, base_dir))
    return archive_blocks.blocks_report(spark, root)


def archive_snapshot_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the topic's documents into a versioned snapshot of the archive; returns the new snapshot."""
    root = workspace.run_folder(spark, "archive_snapshot")
    archive.write_first_snapshot(tables.raw_archive(spark, base_dir), root)
    return spark.read.parquet(archive.merge_into_archive(spark, root, _topic_documents(spark, base_dir)))


def history_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of all four monitors over archived and newer records, written as one table."""
    snapshot = archive_snapshot_merge(spark, base_dir)
    typed = workspace.materialize(records.typed_documents(snapshot))
    return _table_of(spark, base_dir, "history_recompute", monitors.all_results(typed))


def archive_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived offset ranges, gaps and the archiver's commit per partition."""
    return archive.archive_coverage(
        tables.raw_archive(spark, base_dir), tables.offset_commits(spark, base_dir)
    )


def archive_client_lookup(
    spark: SparkSession, base_dir: str, client: str = "198.51.100.23"
) -> DataFrame:
    """Every archived document of one client."""
    return archive.archive_client_lookup(tables.raw_archive(spark, base_dir), client)


def producer_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads the producer sent at more than one topic position."""
    return archive.producer_retry_report(tables.log_messages(spark, base_dir))


def consumer_restart_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume offset and remaining backlog per consumer group and partition."""
    return archive.consumer_restart_backlog(
        tables.offset_commits(spark, base_dir), tables.log_messages(spark, base_dir)
    )


def country_successes_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-country success counts as a gap-free minute series."""
    return reports.country_successes_filled(country_successes(spark, base_dir))


def country_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of 2xx responses per country per minute."""
    return reports.country_success_rate(typed_messages(spark, base_dir))


def host_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per host per minute by status class."""
    return reports.host_status_mix(typed_messages(spark, base_dir))


def host_incident_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients behind each host error incident, with their errors and share."""
    typed = _monitored_fields(spark, base_dir)
    return reports.host_incident_clients(typed, episodes.host_error_episodes(monitors.host_error_bursts(typed)))


def page_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, visitors, missing pages and bytes per host and page."""
    return reports.page_usage(tables.log_messages(spark, base_dir))


def host_minute_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One health row per host per minute."""
    return reports.host_minute_summary(typed_messages(spark, base_dir))


def slow_request_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requests slower than one second per host per 5 minutes."""
    return reports.slow_request_share(typed_messages(spark, base_dir))


def server_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and 5xx per edge server per minute."""
    return reports.server_throughput(typed_messages(spark, base_dir))


def latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 response time per host per 5 minutes."""
    return reports.latency_quantiles(typed_messages(spark, base_dir))


def distinct_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clients per host per minute."""
    return reports.distinct_clients_approx(typed_messages(spark, base_dir))


def country_unique_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct clients and requests per country per hour."""
    return reports.country_unique_clients(typed_messages(spark, base_dir))


def top_clients_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest clients of every event hour."""
    return reports.top_clients_hourly(typed_messages(spark, base_dir))


def heavy_hitter_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients sending at least 0.5% of all requests."""
    return reports.heavy_hitter_clients(typed_messages(spark, base_dir))


def burst_threshold_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the burst threshold only 1% of client windows exceed."""
    return reports.burst_threshold_calibration(client_window_counts(spark, base_dir))


def host_traffic_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host minutes whose volume departs strongly from the host's median minute."""
    return reports.host_traffic_anomalies(typed_messages(spark, base_dir))


def landed_files_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write landed lines as typed records, and the unusable ones with their reason; returns the records."""
    run = workspace.run_folder(spark, "landed_files_ingest")
    outputs.write_landed_ingest(tables.landed_lines(spark, base_dir), f"{run}/typed", f"{run}/rejected")
    return spark.read.parquet(f"{run}/typed")


def landed_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the landed lines that cannot be typed to a table, with the reason; returns the table."""
    rejected = landed.landed_bad_lines(tables.landed_lines(spark, base_dir))
    return _table_of(spark, base_dir, "landed_bad_lines", rejected)


def landed_duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files repeating another file's full content."""
    return landed.landed_duplicate_files(tables.landed_lines(spark, base_dir))


def landed_files_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish usable landed lines to a topic, noting the files in a ledger; returns the lines' messages."""
    lines = tables.landed_lines(spark, base_dir)
    run = workspace.job_folder(spark, "landed_files_to_topic", base_dir)
    outputs.publish_landed_files(spark, lines, f"{run}/topic", f"{run}/ledger")
    return landed.landed_files_to_topic(lines)


def landed_client_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The client burst monitor over landed files instead of the topic."""
    return monitors.client_bursts(landed.landed_files_ingest(tables.landed_lines(spark, base_dir)))


def client_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-client behaviour features, written to the shared folder before model fitting."""
    return workspace.materialize(behaviour.client_features(typed_messages(spark, base_dir)))


def abusive_client_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abuse score in [0, 1] for every client, learned from analyst verdicts."""
    labels = behaviour.training_labels(tables.client_verdicts(spark, base_dir))
    return behaviour.abuse_scores(client_features(spark, base_dir), labels)


def abusive_client_model_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out ROC AUC of the abuse model (70% train, 30% test of labelled clients)."""
    labels = behaviour.training_labels(tables.client_verdicts(spark, base_dir))
    return behaviour.abuse_holdout_auc(client_features(spark, base_dir), labels)


def client_behavior_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients grouped into behaviour clusters by k-means over request features."""
    return behaviour.behaviour_clusters(client_features(spark, base_dir))


def burst_rule_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Burst-rule alerts compared with analyst verdicts."""
    return behaviour.burst_rule_precision(
        tables.client_verdicts(spark, base_dir), client_bursts(spark, base_dir)
    )
