"""Streams across several micro-batches and restarts, and replayed
micro-batches of the replay-safe writers."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from rillet.operators.aggregate import running_count
from rillet.operators.records import tokenize
from rillet.plans import users, words
from rillet.sinks import changelog
from rillet.sources import kafka
from rillet.sources.files import read_table
from rillet.streaming import running_total


def write_parts(src: str, dest: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write rows of a table file as ``parts`` Parquet files (``first``..``last``), an
    hour apart, so that a stream reads them in this order."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    os.makedirs(dest, exist_ok=True)
    for i in range(first, parts if last is None else last):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (3600 * i, 3600 * i))


def test_word_count_job_resumes_without_loss_or_doubles(spark, sf_dir, scratch):
    src = f"{sf_dir}/feed_lines.parquet"
    inp, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_parts(src, inp, 5, 0, 3)
    q = words.start_word_count_job(spark, inp, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert len(os.listdir(out)) >= 3
    write_parts(src, inp, 5, 3, 5)
    q = words.start_word_count_job(spark, inp, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    expected = words.word_count_query(spark, sf_dir)
    assert_same_rows(words.read_word_totals(spark, out), spark_rows(expected))


def test_running_totals_continue_across_restart(spark, sf_dir, scratch):
    src = f"{sf_dir}/feed_lines.parquet"
    inp, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_parts(src, inp, 4, 0, 2)
    words.start_running_totals(spark, inp, out, ck, max_files_per_trigger=1).awaitTermination()
    write_parts(src, inp, 4, 2, 4)
    words.start_running_totals(spark, inp, out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).drop("batch")
    toks = tokenize(read_table(spark, src)).withColumnRenamed("token", "word")
    expected = running_count(toks, "word", ["seq", "pos"]).select("seq", "pos", "word", "total")
    assert_same_rows(got, spark_rows(expected))


def test_running_totals_of_a_frequent_token_spread_and_replay(spark, scratch):
    # Made-up occurrences: one token in every line.
    lines = spark.range(400).select(F.col("id").alias("seq"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pos"))
    tokens = lines.withColumn("token", F.when(F.col("pos") == 0, "often").otherwise(F.concat(F.lit("t"), F.col("seq") % 7)))
    write = running_total.running_totals_writer(f"{scratch}/out", f"{scratch}/totals", span=20)
    for batch_id, (first, end) in enumerate([(0, 100), (100, 250), (250, 250), (250, 400)]):
        batch = tokens.where((F.col("seq") >= first) & (F.col("seq") < end))
        write(batch, batch_id)
        write(batch, batch_id)
    expected = running_count(tokens.withColumnRenamed("token", "word"), "word", ["seq", "pos"])
    columns = ["seq", "pos", "word", "total"]
    assert_same_rows(spark.read.parquet(f"{scratch}/out").select(*columns), spark_rows(expected.select(*columns)))


def test_running_totals_write_only_touched_buckets(spark, scratch):
    write = running_total.running_totals_writer(f"{scratch}/out", f"{scratch}/totals")
    # Made-up occurrences: many tokens, then one of them again and again.
    many = spark.range(200).selectExpr("id seq", "0 pos", "concat('t', id) token")
    write(many, 0)
    for batch_id in (1, 2, 3):
        write(spark.createDataFrame([(1000 + batch_id, 0, "t7")], many.schema), batch_id)
    buckets = {b: [d for d in os.listdir(f"{scratch}/totals/batch={b}") if d.startswith("bucket=")] for b in range(4)}
    # Of the token's bucket, only the newest totals and those before them are left.
    assert len(buckets[0]) == running_total.BUCKETS - 1 and buckets[1] == [] and len(buckets[2]) == len(buckets[3]) == 1
    assert {r["total"] for r in spark.read.parquet(f"{scratch}/out").where("word = 't7'").collect()} == {1, 2, 3, 4}


def test_user_upsert_job_replay_and_restart(spark, sf_dir, scratch):
    src = f"{sf_dir}/user_lines.parquet"
    inp, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_parts(src, inp, 3, 0, 2)
    users.start_user_upsert_job(spark, inp, out, ck, max_files_per_trigger=1).awaitTermination()
    write_parts(src, inp, 3, 2, 3)
    users.start_user_upsert_job(spark, inp, out, ck, max_files_per_trigger=1).awaitTermination()
    accounts = read_table(spark, f"{sf_dir}/user_accounts.parquet")
    before = spark_rows(users.read_user_table(spark, out, accounts))
    # Replaying micro-batch 0 rewrites its own folders and changes nothing.
    first = spark.read.parquet(f"{inp}/part-000.parquet")
    users._apply_lines(out)(first, 0)
    assert_same_rows(users.read_user_table(spark, out, accounts), before)
    expected = users.user_upsert_job_query(spark, sf_dir)
    assert_same_rows(expected, before)
    bad = users.read_quarantine(spark, out)
    assert bad.count() == users.user_lines_quarantine_query(spark, sf_dir).count()


def _derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_messages_without_record_id_are_all_kept(spark):
    made_up = [("a", [("record_id", b"1")]), ("a", [("record_id", b"1")]), ("b", []), ("b", []), ("c", None)]
    sent = spark.createDataFrame(made_up, "value string, headers array<struct<key string, value binary>>")
    assert sorted(r["value"] for r in kafka.drop_repeated_record_ids(sent).collect()) == ["a", "b", "b", "c"]


def test_unfinished_batches_are_not_counted(spark, scratch):
    write = changelog.batch_writer(f"{scratch}/log")
    for i in range(2):
        write(spark.range(2), i)
    os.makedirs(f"{scratch}/log/batch=2/_temporary")
    assert changelog.batch_ids(spark, f"{scratch}/log") == [0, 1]


def test_compaction_keeps_results_and_ignores_old_replays(spark, sf_dir, scratch):
    from rillet.plans import cdc as cdc_plans
    from rillet.sinks.changelog import compact_latest

    # Word totals: compact between runs.
    feed = f"{sf_dir}/feed_lines.parquet"
    write_parts(feed, f"{scratch}/feed", 4, 0, 2)
    words.start_word_count_job(spark, f"{scratch}/feed", f"{scratch}/wc", f"{scratch}/wck",
                               max_files_per_trigger=1).awaitTermination()
    assert compact_latest(spark, f"{scratch}/wc", ["word"]) >= 1
    write_parts(feed, f"{scratch}/feed", 4, 2, 4)
    words.start_word_count_job(spark, f"{scratch}/feed", f"{scratch}/wc", f"{scratch}/wck",
                               max_files_per_trigger=1).awaitTermination()
    assert_same_rows(words.read_word_totals(spark, f"{scratch}/wc"), spark_rows(words.word_count_query(spark, sf_dir)))

    # User table: old lines replayed as a new micro-batch after compaction lose.
    lines = f"{sf_dir}/user_lines.parquet"
    accounts = read_table(spark, f"{sf_dir}/user_accounts.parquet")
    write_parts(lines, f"{scratch}/lines", 3)
    users.start_user_upsert_job(spark, f"{scratch}/lines", f"{scratch}/ut", f"{scratch}/utk",
                                max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(users.read_user_table(spark, f"{scratch}/ut", accounts))
    users.compact_user_table(spark, f"{scratch}/ut", accounts)
    users._apply_lines(f"{scratch}/ut")(spark.read.parquet(f"{scratch}/lines/part-000.parquet"), 99)
    assert_same_rows(users.read_user_table(spark, f"{scratch}/ut", accounts), expected)

    # Mirror: replayed changes after compaction leave the copy unchanged.
    changes = f"{sf_dir}/order_changes.parquet"
    write_parts(changes, f"{scratch}/changes", 3)
    snapshot = read_table(spark, f"{sf_dir}/shop_orders.parquet")
    cdc_plans.start_mirror_job(spark, snapshot, f"{scratch}/changes", f"{scratch}/mi", f"{scratch}/mik",
                               max_files_per_trigger=1).awaitTermination()
    expected = spark_rows(cdc_plans.cdc_mirror_job_query(spark, sf_dir))
    assert_same_rows(cdc_plans.read_mirror(spark, f"{scratch}/mi"), expected)
    cdc_plans.compact_mirror(spark, f"{scratch}/mi")
    assert_same_rows(cdc_plans.read_mirror(spark, f"{scratch}/mi"), expected)
    replay = spark.read.parquet(f"{scratch}/changes/part-000.parquet").where("value IS NOT NULL")
    from rillet.sinks.changelog import batch_writer

    batch_writer(f"{scratch}/mi/changes")(replay, 99)
    assert_same_rows(cdc_plans.read_mirror(spark, f"{scratch}/mi"), expected)


def test_text_line_source_round_trip_across_restart(spark, scratch):
    # Made-up feed lines with awkward text.
    rows = [(1, "a,b,a"), (2, ""), (3, ",,,"), (4, " a ,A\r"), (5, "流量,ß,İ"), (6, "x,"), (7, "7,8,9")]
    folder = f"{scratch}/lines"
    os.makedirs(folder)

    def write(name, part):
        with open(f"{folder}/{name}.txt", "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{s},{v}\n" for s, v in part))

    write("a", rows[:4])
    words.start_text_line_source(spark, folder, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    write("b", rows[4:])
    words.start_text_line_source(spark, folder, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), rows)


def test_late_first_copies_are_kept(spark, scratch):
    # Made-up messages; the third is older than any delay after the first.
    schema = "key binary, value binary, timestamp timestamp"
    for value, time in [("a", "2026-03-02"), ("a", "2026-03-02"), ("late", "2026-01-01")]:
        (spark.createDataFrame([(None, value)], "key string, value string")
         .select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(time).cast("timestamp").alias("timestamp"))
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        kept = kafka.drop_repeats_within(spark.readStream.schema(schema).parquet(f"{scratch}/in"), "1 hour")
        (kept.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start().awaitTermination())
    assert sorted(bytes(r["value"]) for r in spark.read.parquet(f"{scratch}/out").collect()) == [b"a", b"late"]
