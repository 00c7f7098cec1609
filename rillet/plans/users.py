"""Applying ``id,name,age`` lines to a keyed user table.

``user_lines`` holds the lines in arrival order (``seq``) and
``user_accounts`` the table before they are applied.  A line is valid when,
split on commas with trailing empty fields dropped, it has at least three
fields, the first is a BIGINT and the third an INT, each written as an
optional sign and ASCII digits.  The latest valid line per id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.aggregate import upsert_latest
from rillet.operators.records import (
    bad_user_lines,
    delimited_to_rows,
    rows_to_json,
    user_line_error,
    valid_user_lines,
)
from rillet.session import work_dir
from rillet.sinks.changelog import SNAPSHOTS, all_rows, batch_ids, batch_writer, latest_snapshot, rows_after
from rillet.sources.files import read_table, stream_table
from rillet.plans import table


def delimited_to_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user line as typed ``(seq, id, name, age, bad)``."""
    return delimited_to_rows(read_table(spark, table(data_dir, "user_lines")), mode="flag")


def user_lines_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user lines that cannot be applied to a quarantine table
    and read it back as ``(seq, value)``."""
    path = work_dir(spark, "user_quarantine") + "/quarantine"
    bad_user_lines(read_table(spark, table(data_dir, "user_lines"))).select("seq", "value") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_line_errors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad user lines per reason: ``(reason, lines)``."""
    lines = read_table(spark, table(data_dir, "user_lines"))
    reasons = lines.select(user_line_error("value").alias("reason")).where(F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def upsert_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid line per id: ``(id, name, age, seq)``."""
    valid = valid_user_lines(read_table(spark, table(data_dir, "user_lines")))
    return upsert_latest(valid, "id", "seq").select("id", "name", "age", "seq")


def upsert_report(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per id with valid lines: how many, and whether applying the latest
    inserts, updates or leaves the table row as it is."""
    latest = valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by(F.struct("name", "age"), "seq").alias("_new"),
    )
    cur = accounts.select("id", F.col("name").alias("_old_name"), F.col("age").alias("_old_age"),
                          F.lit(True).alias("_exists"))
    joined = latest.join(cur, "id", "left")
    same = (F.col("_new.name") == F.col("_old_name")) & (F.col("_new.age") == F.col("_old_age"))
    action = (
        F.when(F.col("_exists").isNull(), F.lit("insert"))
        .when(F.coalesce(same, F.lit(False)), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select("id", "lines", action.alias("action"))


def user_upsert_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What applying ``user_lines`` does to each id of ``user_accounts``."""
    valid = valid_user_lines(read_table(spark, table(data_dir, "user_lines")))
    return upsert_report(valid, read_table(spark, table(data_dir, "user_accounts")))


def _apply_lines(output_path: str):
    quarantine = batch_writer(f"{output_path}/quarantine")
    updates = batch_writer(f"{output_path}/updates")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            quarantine(bad_user_lines(batch).select("seq", "value"), batch_id)
            latest = upsert_latest(valid_user_lines(batch), "id", "seq")
            updates(latest.select("id", "name", "age", "seq"), batch_id)
        finally:
            batch.unpersist()

    return apply


def start_user_upsert_job(spark: SparkSession, lines_path: str, output_path: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Stream user lines and record, per micro-batch, the bad lines and the
    latest valid line per id.

    Each micro-batch writes its own ``batch=<id>`` folders with overwrite,
    so a replayed micro-batch leaves the same files, and readers resolve
    the latest line per id by ``seq`` whatever the batch order.  The keyed
    table is read with :func:`read_user_table`.
    """
    lines = stream_table(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(_apply_lines(output_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _user_table(spark: SparkSession, output_path: str, accounts: DataFrame, through: int | None = None) -> DataFrame:
    updates_path = f"{output_path}/updates"
    snap, upto = latest_snapshot(spark, updates_path)
    base = spark.read.parquet(snap) if snap is not None else accounts.select("id", "name", "age")
    updates = rows_after(spark, updates_path, upto, through=through)
    if updates is None:
        updates = base.limit(0).select("id", "name", "age", F.lit(None).cast("long").alias("seq"))
    return upsert_latest(updates.select("id", "name", "age", "seq"), "id", "seq", base=base)


def read_user_table(spark: SparkSession, output_path: str, accounts: DataFrame) -> DataFrame:
    """The keyed table: ``accounts`` (or the newest snapshot) with every
    later recorded update applied."""
    return _user_table(spark, output_path, accounts).select("id", "name", "age")


def compact_user_table(spark: SparkSession, output_path: str, accounts: DataFrame) -> int:
    """Fold the recorded updates into a snapshot of the table that keeps
    each row's ``seq``, so replays of older lines still lose; returns the
    last folded micro-batch id."""
    updates_path = f"{output_path}/updates"
    ids = batch_ids(spark, updates_path)
    if not ids:
        return -1
    table = _user_table(spark, output_path, accounts, through=ids[-1])
    table.write.mode("overwrite").parquet(f"{updates_path}/{SNAPSHOTS}/upto={ids[-1]}")
    return ids[-1]


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return all_rows(spark, f"{output_path}/quarantine")


def user_upsert_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert job over ``user_lines`` and read the resulting table."""
    base = work_dir(spark, "user_upsert_job")
    q = start_user_upsert_job(spark, table(data_dir, "user_lines"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_user_table(spark, f"{base}/out", read_table(spark, table(data_dir, "user_accounts")))


def rows_to_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_accounts`` rows as JSON objects with fields id, name, age, updated_at."""
    accounts = read_table(spark, table(data_dir, "user_accounts"))
    return rows_to_json(accounts, ["id", "name", "age", "updated_at"], keep=("id",))


# DuckDB statements over the same tables, stating what the queries return.
_PARSED_LINES = """
WITH parts AS (
    SELECT seq, value,
           CASE WHEN regexp_full_match(value, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM user_lines
), parsed AS (
    SELECT seq, value,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           f[2] AS name,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
    FROM parts
), lines AS (
    SELECT seq, value, id, name, age, (id IS NOT NULL AND age IS NOT NULL) AS good FROM parsed
)"""

DELIMITED_TO_ROWS_SQL = _PARSED_LINES + """
SELECT seq, CASE WHEN good THEN id END AS id, CASE WHEN good THEN name END AS name,
       CASE WHEN good THEN age END AS age, NOT good AS bad
FROM lines
"""

USER_LINES_QUARANTINE_SQL = _PARSED_LINES + """
SELECT seq, value FROM lines WHERE NOT good
"""

UPSERT_LATEST_SQL = _PARSED_LINES + """
SELECT id, arg_max(name, seq) AS name, arg_max(age, seq) AS age, max(seq) AS seq
FROM lines WHERE good GROUP BY id
"""

USER_UPSERT_REPORT_SQL = _PARSED_LINES + """
, latest AS (
    SELECT id, count(*) AS lines, arg_max(name, seq) AS name, arg_max(age, seq) AS age
    FROM lines WHERE good GROUP BY id
)
SELECT l.id, CAST(l.lines AS BIGINT) AS lines,
       CASE WHEN a.id IS NULL THEN 'insert'
            WHEN l.name = a.name AND l.age = a.age THEN 'same'
            ELSE 'update' END AS action
FROM latest l LEFT JOIN user_accounts a ON l.id = a.id
"""

USER_UPSERT_JOB_SQL = _PARSED_LINES + """
, latest AS (
    SELECT id, arg_max(name, seq) AS name, arg_max(age, seq) AS age
    FROM lines WHERE good GROUP BY id
)
SELECT id, name, age FROM latest
UNION ALL
SELECT id, name, age FROM user_accounts a WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = a.id)
"""

VALID_USER_LINES_SQL = _PARSED_LINES + """
SELECT seq, id, name, age FROM lines WHERE good
"""

USER_LINE_ERRORS_SQL = _PARSED_LINES + """, reasons AS (
    SELECT CASE WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'bad_age'
           END AS reason
    FROM parts
)
SELECT reason, CAST(count(*) AS BIGINT) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY reason
"""
