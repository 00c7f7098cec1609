"""Order versions against a plain statement, across restarts, replays and parts of the log."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows, duck, spark_rows
from rillet.operators.history import versions
from rillet.plans import cdc, order_history
from rillet.sources.files import stream_table
from test_captured_tables import write_slices


def test_history_survives_restart_and_replay(spark, any_dir, scratch):
    inp, src = f"{scratch}/in", f"{any_dir}/order_changes.parquet"
    n = pq.read_metadata(src).num_rows
    start = lambda: order_history.start_order_history(
        spark, spark.read.parquet(f"{any_dir}/shop_orders.parquet"), stream_table(spark, inp, max_files_per_trigger=1),
        f"{scratch}/history", f"{scratch}/checkpoint").awaitTermination()
    write_slices(src, inp, [0, n // 3, n // 2])
    start()
    # The rest, and all that was there before once more.
    write_slices(src, inp, [n // 2, n])
    spark.read.parquet(f"{inp}/rows-{0:09d}.parquet").coalesce(1).write.mode("append").parquet(inp)
    start()
    history = order_history.read_order_history(spark, f"{scratch}/history")
    assert_matches_sql(history, any_dir, order_history.ORDER_HISTORY_SQL)
    current, columns = duck(any_dir, cdc.CDC_MIRROR_JOB_SQL)
    assert_same_rows(history.where("to_lsn is null").select(*columns), current)


def test_versions_of_a_busy_key_and_after_a_delete(spark):
    # Made-up changes: key 1 is deleted and comes back, and its table is truncated at the end.
    rows = [(None, "r", "a", 1, "v0"), (10, "u", "a", 1, "v1"), (10, "u", "a", 1, "v1"), (20, "d", "a", 1, None), (30, "c", "a", 1, "v2"),
            (45, "u", "b", 1, "v3"), (50, "t", "a", None, None), (40, "c", "a", 2, "w0"), (60, "d", "a", 2, None)]
    changes = spark.createDataFrame(rows, "lsn long, op string, table string, id long, image string").withColumn("db", F.lit("d"))
    want = [(1, 1, None, 10, "v0"), (1, 2, 10, 20, "v1"), (1, 3, 30, 45, "v2"), (1, 4, 45, None, "v3"), (2, 1, 40, 50, "w0")]
    for span in (1, 15, 10 ** 6):
        found = versions(changes, "id", span).select("id", "version", "from_lsn", "to_lsn", "image")
        assert sorted(spark_rows(found), key=str) == sorted(want, key=str)


def test_field_changes(spark, any_dir):
    assert_matches_sql(order_history.order_field_changes_query(spark, any_dir), any_dir, order_history.ORDER_FIELD_CHANGES_SQL)
