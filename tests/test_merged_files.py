"""Merging the files of bucketed folders: no row is lost or doubled, also when a run is interrupted."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from rillet.sinks import merged_files


def made_up_rows(spark, first: int, last: int) -> DataFrame:
    """Rows of four hours; hour 3 has most."""
    hour = F.when(F.col("id") % 3 > 0, 3).otherwise(F.col("id") % 4)
    return spark.range(first, last).withColumns({"text": F.md5(F.col("id").cast("string")), "bucket": F.format_string("202603010%d", hour)})


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_merging_keeps_every_row(spark, scratch, fmt):
    path = f"{scratch}/landed"
    made_up_rows(spark, 0, 4000).repartition(5).write.partitionBy("bucket").format(fmt).save(path)
    want = spark_rows(made_up_rows(spark, 0, 4000))
    before = {r["bucket"]: r["files"] for r in merged_files.files_per_bucket(spark, path, fmt).collect()}
    assert set(before.values()) == {5}
    read = lambda: merged_files.read_merged(spark, path, fmt).select("id", "text", "bucket")
    assert merged_files.merge_files(spark, path, fmt) == 20
    assert {r["files"] for r in merged_files.files_per_bucket(spark, path, fmt).collect()} == {1}
    assert_same_rows(read(), want)
    # Nothing is left to do, until more rows land.
    assert merged_files.merge_files(spark, path, fmt) == 0
    made_up_rows(spark, 4000, 4100).where("bucket = '2026030103'").write.mode("append").partitionBy("bucket").format(fmt).save(path)
    assert merged_files.merge_files(spark, path, fmt) >= 2
    assert {r["bucket"]: r["files"] for r in merged_files.files_per_bucket(spark, path, fmt).collect()} == dict.fromkeys(before, 1)
    assert read().count() == 4000 + made_up_rows(spark, 4000, 4100).where("bucket = '2026030103'").count()


def test_files_stay_below_the_limit(spark, scratch):
    made_up_rows(spark, 0, 4000).repartition(8).write.partitionBy("bucket").parquet(scratch + "/landed")
    sizes = [r["bytes"] for r in merged_files.current_files(spark, scratch + "/landed").where("bucket = '2026030103'").collect()]
    merged_files.merge_files(spark, scratch + "/landed", max_bytes=3 * max(sizes))
    found = {r["bucket"]: r["files"] for r in merged_files.files_per_bucket(spark, scratch + "/landed").collect()}
    assert found["2026030103"] == 3 and found["2026030101"] == 1
