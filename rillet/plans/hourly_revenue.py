"""Course-order revenue per hour and category, with a flag for hours that are complete.

Each micro-batch writes what its own records add to every hour, and the latest
record time that it has seen.  Readers add the parts up, and call an hour final when
the latest time of all, less a delay, has passed its end.  An order that comes later
still counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans import table
from rillet.plans.topics import HOURLY_COURSE_REVENUE_SQL, hourly_revenue, revenue_rows
from rillet.session import work_dir
from rillet.sinks.changelog import batch_writer, rows_after
from rillet.sources.files import stream_table
from rillet.sources.kafka import topic_records
from rillet.streaming.first_copies import first_copies

DELAY = "5 seconds"


def revenue_writer(path: str):
    """A ``foreachBatch`` function that writes what a micro-batch's records add, and their latest time."""
    add, note_time = batch_writer(f"{path}/parts"), batch_writer(f"{path}/times")

    def write(batch: DataFrame, batch_id: int) -> None:
        add(hourly_revenue(revenue_rows(batch.where("value is not null"))), batch_id)
        note_time(batch.agg(F.max("timestamp").alias("latest")), batch_id)

    return first_copies(f"{path}/copies", write)


def start_final_revenue(spark: SparkSession, records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow a stream of course-order records."""
    writer = records.writeStream.foreachBatch(revenue_writer(path)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_final_revenue(spark: SparkSession, path: str, delay: str = DELAY) -> DataFrame:
    """``(hour, categoryId, orders, revenue, final)`` after all whole micro-batches."""
    parts, times = rows_after(spark, f"{path}/parts", -1), rows_after(spark, f"{path}/times", -1)
    if times is None:
        return spark.createDataFrame([], "hour string, categoryId int, orders long, revenue double, final boolean")
    passed = times.agg((F.max("latest") - F.expr(f"interval {delay}")).alias("passed"))
    totals = parts.groupBy("hour", "categoryId").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # Of hours as text, in UTC, the order is that of time.
    last_whole = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("passed").cast("timestamp_ntz"))
                               - F.expr("interval 1 hour"), "yyyyMMddHH")
    return totals.join(F.broadcast(passed)).select(
        "hour", "categoryId", "orders", "revenue", F.coalesce(F.col("hour") <= last_whole, F.lit(False)).alias("final"))


def final_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow all course orders of ``course_events`` and read the revenue."""
    base = work_dir(spark, "final_revenue")
    records = topic_records(stream_table(spark, table(data_dir, "course_events")), "course-orders", drop_copies=False)
    start_final_revenue(spark, records, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_final_revenue(spark, f"{base}/out")


# DuckDB statement over the same table, stating what the query returns.
FINAL_REVENUE_SQL = f"""
SELECT r.*, strptime(hour, '%Y%m%d%H') + INTERVAL 1 HOUR <= (SELECT max("timestamp") - INTERVAL 5 SECOND
                                                             FROM course_events WHERE topic = 'course-orders') AS final
FROM ({HOURLY_COURSE_REVENUE_SQL}) r
"""
