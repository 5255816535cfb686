"""Each batch job equals its DuckDB reference SQL over the same tables."""

import os

import pytest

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
from accessflow.plans import jobs
from oracle import assert_same

CASES = {
    "parse_records": records.PARSE_RECORDS_SQL,
    "typed_log_table": records.TYPED_LOG_TABLE_SQL,
    "typed_log_hourly_loads": loads.TYPED_LOG_HOURLY_LOADS_SQL,
    "alert_delay": delays.ALERT_DELAY_SQL,
    "client_bursts": monitors.CLIENT_BURSTS_SQL,
    "client_bursts_panes": monitors.CLIENT_BURSTS_SQL,
    "page_usage": reports.PAGE_USAGE_SQL,
    "client_window_counts": monitors.CLIENT_WINDOW_COUNTS_SQL,
    "host_error_bursts": monitors.HOST_ERROR_BURSTS_SQL,
    "country_successes": monitors.COUNTRY_SUCCESSES_SQL,
    "host_latency": monitors.HOST_LATENCY_SQL,
    "burst_episodes": episodes.BURST_EPISODES_SQL,
    "host_error_episodes": episodes.HOST_ERROR_EPISODES_SQL,
    "client_sessions": episodes.CLIENT_SESSIONS_SQL,
    "alert_digest_hourly": reports.ALERT_DIGEST_HOURLY_SQL,
    "client_host_fanout": reports.CLIENT_HOST_FANOUT_SQL,
    "lateness_profile": reports.LATENESS_PROFILE_SQL,
    "watermark_drop_count": reports.WATERMARK_DROP_COUNT_SQL,
    "country_success_rate": reports.COUNTRY_SUCCESS_RATE_SQL,
    "host_status_mix": reports.HOST_STATUS_MIX_SQL,
    "host_minute_summary": reports.HOST_MINUTE_SUMMARY_SQL,
    "slow_request_share": reports.SLOW_REQUEST_SHARE_SQL,
    "server_throughput": reports.SERVER_THROUGHPUT_SQL,
    "country_unique_clients": reports.COUNTRY_UNIQUE_CLIENTS_SQL,
    "top_clients_hourly": reports.TOP_CLIENTS_HOURLY_SQL,
    "heavy_hitter_clients": reports.HEAVY_HITTER_CLIENTS_SQL,
    "burst_threshold_calibration": reports.BURST_THRESHOLD_CALIBRATION_SQL,
    "host_traffic_anomalies": reports.HOST_TRAFFIC_ANOMALIES_SQL,
    "country_successes_filled": reports.COUNTRY_SUCCESSES_FILLED_SQL,
    "schema_drift_fields": quality.SCHEMA_DRIFT_FIELDS_SQL,
    "invalid_record_summary": quality.INVALID_RECORD_SUMMARY_SQL,
    "changelog_latest": changelog.CHANGELOG_LATEST_SQL,
    "raw_archive_load": archive.RAW_ARCHIVE_LOAD_SQL,
    "archive_offset_blocks": archive_blocks.ARCHIVE_OFFSET_BLOCKS_SQL,
    "archive_count": archive.ARCHIVE_COUNT_SQL,
    "archive_merge": archive.ARCHIVE_MERGE_SQL,
    "archive_coverage": archive.ARCHIVE_COVERAGE_SQL,
    "archive_client_lookup": archive.ARCHIVE_CLIENT_LOOKUP_SQL,
    "producer_retry_report": archive.PRODUCER_RETRY_REPORT_SQL,
    "consumer_restart_backlog": archive.CONSUMER_RESTART_BACKLOG_SQL,
    "landed_files_ingest": landed.LANDED_FILES_INGEST_SQL,
    "landed_bad_lines": landed.LANDED_BAD_LINES_SQL,
    "landed_duplicate_files": landed.LANDED_DUPLICATE_FILES_SQL,
    "landed_client_bursts": landed.LANDED_CLIENT_BURSTS_SQL,
    "burst_rule_precision": behaviour.BURST_RULE_PRECISION_SQL,
}


def scales(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name):
    for base in scales(data_root):
        assert_same(getattr(jobs, name)(spark, base), CASES[name], base)


def test_alerts_are_neither_empty_nor_everything(spark, sf001):
    counts = jobs.client_window_counts(spark, sf001)
    bursts = jobs.client_bursts(spark, sf001).count()
    assert 0 < bursts < counts.count()
