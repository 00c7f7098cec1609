"""Plan properties: per-record transforms stay narrow and JVM-side, scans
are pruned, and the event-time stream reports its watermark."""

from __future__ import annotations

import contextlib
import io

import pytest
from rillet.operators.records import (
    tokenize,
)
from rillet.plans import topics
from rillet.sources.generator import assign_addresses


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_address_assignment_broadcasts_the_checked_ranges(spark, sf_dir):
    users = spark.read.parquet(f"{sf_dir}/user_accounts.parquet").select("id")
    plan = _plan(assign_addresses(users, spark.read.parquet(f"{sf_dir}/ip_ranges.parquet"), "id"))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_topic_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = _plan(topics.late_course_orders_query(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(value), EqualTo(topic,course-orders)]" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "headers" not in read_schema and "key" not in read_schema


def test_processing_time_bucket_is_the_current_hour(spark, sf_dir):
    import datetime as dt

    from rillet.plans.outputs import time_bucket_processing_query

    before = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H")
    buckets = {r["bucket"] for r in time_bucket_processing_query(spark, sf_dir).select("bucket").distinct().collect()}
    after = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H")
    assert buckets <= {before, after} and len(buckets) == 1
