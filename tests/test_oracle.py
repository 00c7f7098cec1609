"""Queries checked against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql
from rillet.plans import cdc, topics, users, words

CASES = [
    ("word_count", words.word_count_query, words.WORD_COUNT_SQL),
    ("tokenize", words.tokenize_query, words.TOKENIZE_SQL),
    ("running_totals_batch", words.running_totals_batch, words.RUNNING_TOTALS_SQL),
    ("stream_running_sum", words.stream_running_sum_query, words.RUNNING_TOTALS_SQL),
    ("word_count_job", words.word_count_job_query, words.WORD_COUNT_SQL),
    ("delimited_to_rows", users.delimited_to_rows_query, users.DELIMITED_TO_ROWS_SQL),
    ("user_lines_quarantine", users.user_lines_quarantine_query, users.USER_LINES_QUARANTINE_SQL),
    ("upsert_latest", users.upsert_latest_query, users.UPSERT_LATEST_SQL),
    ("user_upsert_report", users.user_upsert_report_query, users.USER_UPSERT_REPORT_SQL),
    ("user_upsert_job", users.user_upsert_job_query, users.USER_UPSERT_JOB_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, any_dir, name, query, sql):
    assert_matches_sql(query(spark, any_dir), any_dir, sql)


CDC_CASES = [
    ("cdc_filter_tables", cdc.cdc_filter_tables_query, cdc.CDC_FILTER_TABLES_SQL),
    ("cdc_flatten", cdc.cdc_flatten_query, cdc.CDC_FLATTEN_SQL),
    ("cdc_normalize_temporals", cdc.cdc_normalize_temporals_query, cdc.CDC_NORMALIZE_TEMPORALS_SQL),
    ("cdc_change_counts", cdc.cdc_change_counts_query, cdc.CDC_CHANGE_COUNTS_SQL),
    ("source_cdc_snapshot", cdc.source_cdc_snapshot_query, cdc.SOURCE_CDC_SNAPSHOT_SQL),
    ("source_cdc_changes", cdc.source_cdc_changes_query, cdc.SOURCE_CDC_CHANGES_SQL),
    ("cdc_capture_job", cdc.cdc_capture_job_query, cdc.CDC_CAPTURE_JOB_SQL),
    ("cdc_mirror_job", cdc.cdc_mirror_job_query, cdc.CDC_MIRROR_JOB_SQL),
]


@pytest.mark.parametrize("name,query,sql", CDC_CASES, ids=[c[0] for c in CDC_CASES])
def test_cdc_query_matches_sql(spark, any_dir, name, query, sql):
    assert_matches_sql(query(spark, any_dir), any_dir, sql)


def test_capture_lag_matches_sql(spark, any_dir):
    df = cdc.cdc_capture_lag_query(spark, any_dir).drop("median_lag_ms")
    assert_matches_sql(df, any_dir, cdc.CDC_CAPTURE_LAG_SQL)
    med = cdc.cdc_capture_lag_query(spark, any_dir).where("median_lag_ms > max_lag_ms").count()
    assert med == 0


def test_user_line_errors_match_sql(spark, any_dir):
    assert_matches_sql(users.user_line_errors_query(spark, any_dir), any_dir, users.USER_LINE_ERRORS_SQL)
    total = users.user_line_errors_query(spark, any_dir).agg({"lines": "sum"}).first()[0] or 0
    assert total == users.user_lines_quarantine_query(spark, any_dir).count()


def test_topic_replays_match_sql(spark, any_dir):
    assert_matches_sql(topics.topic_replays_query(spark, any_dir), any_dir, topics.TOPIC_REPLAYS_SQL)
