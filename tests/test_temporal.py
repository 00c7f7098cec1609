"""Time rendering does not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.temporal import epoch_day_text, epoch_pattern, epoch_text, iso_utc_to_zone_text

CASES = [
    ("days", 19723, "2024-01-01"),
    ("days", -1, "1969-12-31"),
    ("ms", 1710037800123, "2024-03-10 02:30:00"),
    ("ms", -1, "1969-12-31 23:59:59"),
    ("us", 1704067207179575, "2024-01-01 00:00:07"),
    ("us", -1, "1969-12-31 23:59:59"),
    ("ns", 1704067200999999999, "2024-01-01 00:00:00"),
    ("ns", -1, "1969-12-31 23:59:59"),
]

ZONED = [
    ("2024-01-01T16:30:00Z", "2024-01-02 00:30:00"),
    ("2024-01-01T16:30:00.123Z", "2024-01-02 00:30:00"),
    ("2026-03-01T16:30:00.123Z", "2026-03-02 00:30:00"),
    ("not a time", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_text_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(u, x) for u, x, _ in CASES], "unit string, x long")
        for unit, x, want in CASES:
            col = epoch_day_text(F.col("x")) if unit == "days" else epoch_text(F.col("x"), unit)
            got = df.where((F.col("unit") == unit) & (F.col("x") == x)).select(col).first()[0]
            assert got == want, (unit, x)
        zdf = spark.createDataFrame(ZONED, "t string, want string")
        for r in zdf.select(iso_utc_to_zone_text("t", "Asia/Shanghai").alias("got"), "want").collect():
            assert r["got"] == r["want"]
        b = spark.createDataFrame([(1710037800123,)], "x long").select(epoch_pattern("x", "ms")).first()[0]
        assert b == "2024031002"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_custom_bucket_patterns(spark):
    df = spark.createDataFrame([(1710037805123,), (-1,)], "x long")
    got = [r[0] for r in df.select(epoch_pattern("x", "ms", "yyyy-MM-dd'T'HH:mm:ss")).collect()]
    assert got == ["2024-03-10T02:30:05", "1969-12-31T23:59:59"]
    days = [r[0] for r in df.select(epoch_pattern("x", "ms", "yyyyMMdd")).collect()]
    assert days == ["20240310", "19691231"]
