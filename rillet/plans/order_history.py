"""The history of orders: every version, and the part of the change log in which it held.

The job adds each micro-batch's changes to a table, so its work depends on what
changed and not on the age of the history.  Where a version ends follows from the
changes after it and is worked out on reading, so replays and late changes do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.cdc import UPSERT_OPS
from rillet.operators.history import versions
from rillet.plans import table
from rillet.plans.cdc import ORDER_KEY
from rillet.session import exists, work_dir
from rillet.sinks.changelog import batch_writer, rows_after
from rillet.sources.files import read_table, stream_table

_PLACE = ["db_name", "table_name"]


def _captured(rows: DataFrame) -> DataFrame:
    image = F.struct(*[c for c in rows.columns if c not in (ORDER_KEY, *_PLACE)])
    return rows.select(F.lit(None).cast("long").alias("lsn"), F.lit("r").alias("op"), F.col("db_name").alias("db"),
                       F.col("table_name").alias("table"), ORDER_KEY, image.alias("image"))


def _changed(changes: DataFrame) -> DataFrame:
    """Changes that start or end versions; an upsert without an image does neither."""
    v = F.col("value")
    return changes.where((v["op"].isin(*UPSERT_OPS) & v["after"].isNotNull()) | v["op"].isin("d", "t")).select(
        "lsn", v["op"].alias("op"), v["source"]["db"].alias("db"), v["source"]["table"].alias("table"),
        F.col("key")[ORDER_KEY].alias(ORDER_KEY), v["after"].dropFields(ORDER_KEY).alias("image"))


def start_order_history(spark: SparkSession, captured: DataFrame, changes: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Record the ``captured`` rows as first versions once, then follow ``changes``."""
    if not exists(spark, f"{path}/captured/_SUCCESS"):
        _captured(captured).write.mode("overwrite").parquet(f"{path}/captured")
    writer = _changed(changes).writeStream.foreachBatch(batch_writer(f"{path}/changes")).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_order_history(spark: SparkSession, path: str) -> DataFrame:
    """``(order_id, version, from_lsn, to_lsn, db_name, table_name, ...)``, a row for each version.

    Those whose ``to_lsn`` is null are the orders' current rows."""
    log = spark.read.parquet(f"{path}/captured")
    changes = rows_after(spark, f"{path}/changes", -1)
    if changes is not None:
        log = log.unionByName(changes.drop("batch"))
    return versions(log, ORDER_KEY).withColumnsRenamed({"db": "db_name", "table": "table_name"}).select(
        ORDER_KEY, "version", "from_lsn", "to_lsn", *_PLACE, "image.*")


def order_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all ``shop_orders`` and ``order_changes`` and read the history."""
    base = work_dir(spark, "order_history")
    start_order_history(spark, read_table(spark, table(data_dir, "shop_orders")), stream_table(spark, table(data_dir, "order_changes")),
                        f"{base}/history", f"{base}/checkpoint").awaitTermination()
    return read_order_history(spark, f"{base}/history")


def order_field_changes(changes: DataFrame) -> DataFrame:
    """``(lsn, order_id, field, old_value, new_value, changed_at)``: a row for each field that an update changed.

    Updates whose old row wasn't logged are left out.  Values are text, times as they are stored."""
    v = F.col("value")
    updates = changes.where((v["op"] == "u") & v["before"].isNotNull() & v["after"].isNotNull()).dropDuplicates(["lsn"])
    fields = changes.schema["value"].dataType["after"].dataType.fieldNames()
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), v["before"][f].cast("string").alias("old_value"),
                               v["after"][f].cast("string").alias("new_value")) for f in fields])
    differ = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return updates.select("lsn", F.col("key")[ORDER_KEY].alias(ORDER_KEY), F.inline(differ), v["source"]["ts_ms"].alias("changed_at"))


def order_field_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each update in ``order_changes`` changed."""
    return order_field_changes(read_table(spark, table(data_dir, "order_changes")))


# DuckDB statements over the same tables, stating what the queries return.
_FIELDS = ["customer_id", "item", "qty", "amount", "status", "order_date", "created_at", "updated_at", "paid_at", "synced_ns",
           "slot_us", "note"]

ORDER_HISTORY_SQL = f"""
WITH live AS (
    SELECT lsn, key.order_id AS order_id, value.op AS op, value.source.db AS db_name, value.source."table" AS table_name,
           value.after AS img
    FROM order_changes WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY lsn) = 1
), events AS (
    SELECT order_id, CAST(NULL AS BIGINT) AS lsn, true AS starts, db_name, table_name, {", ".join(_FIELDS)} FROM shop_orders
    UNION ALL
    SELECT order_id, lsn, op <> 'd', db_name, table_name, {", ".join(f"img.{f}" for f in _FIELDS)} FROM live
    WHERE op = 'd' OR (op IN ('c', 'r', 'u') AND img IS NOT NULL)
), ordered AS (
    SELECT *, lead(lsn) OVER w AS next_lsn, count(*) FILTER (starts) OVER w AS version
    FROM events WINDOW w AS (PARTITION BY order_id ORDER BY lsn NULLS FIRST)
)
SELECT order_id, CAST(version AS INTEGER) AS version, lsn AS from_lsn,
       least(next_lsn, (SELECT min(t.lsn) FROM live t WHERE t.op = 't' AND t.db_name = o.db_name AND t.table_name = o.table_name
                        AND t.lsn > coalesce(o.lsn, -1))) AS to_lsn,
       db_name, table_name, {", ".join(_FIELDS)}
FROM ordered o WHERE starts
"""

ORDER_FIELD_CHANGES_SQL = "\nUNION ALL\n".join(f"""
SELECT DISTINCT lsn, key.order_id AS order_id, '{f}' AS field, CAST(value.before.{f} AS VARCHAR) AS old_value,
       CAST(value.after.{f} AS VARCHAR) AS new_value, value.source.ts_ms AS changed_at
FROM order_changes WHERE value.op = 'u' AND value.before IS NOT NULL AND value.after IS NOT NULL
  AND value.before.{f} IS DISTINCT FROM value.after.{f}""" for f in ["order_id", *_FIELDS])
