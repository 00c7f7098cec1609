"""Course orders from the topic beside the catalog's list price.

Discounts show as a difference between the price paid, ``money``, and the price
of the course with exactly the order's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.jsonfields import typed_fields, with_parsed_json
from rillet.plans import table
from rillet.plans.courses import topic_stream
from rillet.plans.topics import COURSE_RECORDS_SQL, duck_course_parse
from rillet.session import work_dir
from rillet.sinks.changelog import all_rows, batch_writer
from rillet.sources.files import read_table
from rillet.streaming.first_copies import first_copies

#: What an order must hold: name, type and the value where it is missing or null.
PAID_FIELDS = [("id", "int", 0), ("name", "string", None), ("money", "double", 0.0), ("ts", "bigint", None)]
_RECORD = ("partition", "offset")


def list_prices(catalog: DataFrame) -> DataFrame:
    """``(name, course_id, list_price)``; of courses that share a name, the one with the lowest id."""
    first = F.min(F.struct("course_id", F.col("money").alias("list_price")))
    return catalog.groupBy("name").agg(first.alias("course")).select("name", "course.*")


def start_priced_orders(records: DataFrame, catalog: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write each order of the topic with its course's id and list price, null if
    no course has its name, to ``<output>/orders``.

    Messages that aren't one JSON object with convertible fields go to
    ``<output>/quarantine``.  A replayed micro-batch replaces its own folders, and
    records delivered before are dropped by the bitmaps in ``<output>/copies``.
    The catalog is read anew for each micro-batch, and Spark sends it to all tasks
    only while its size is below the session's broadcast threshold.
    """
    keep_orders, set_aside = batch_writer(f"{output_path}/orders"), batch_writer(f"{output_path}/quarantine")

    def parse(batch: DataFrame) -> DataFrame:
        kept = ["topic", *_RECORD]
        messages = batch.select(*kept, F.col("value").cast("string").alias("value"))
        fields, bad = typed_fields(PAID_FIELDS)
        # Only messages that are set aside are written as text.
        return with_parsed_json(messages, "value", [*kept, "value"]).select(
            *kept, F.when(bad, F.col("value")).alias("value"), *fields, bad.alias("bad"))

    def price(parsed: DataFrame, batch_id: int) -> None:
        keep_orders(parsed.where("not bad").drop("topic", "value", "bad").join(list_prices(catalog), "name", "left")
                    .select(*_RECORD, *[name for name, _, _ in PAID_FIELDS], "course_id", "list_price"), batch_id)
        set_aside(parsed.where("bad and value is not null").select(*_RECORD, "value"), batch_id)

    writer = (records.writeStream.foreachBatch(first_copies(f"{output_path}/copies", price, parse))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def priced_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the recorded topic's orders and read them back."""
    base = work_dir(spark, "priced_orders")
    records = topic_stream(spark, table(data_dir, "course_events"), drop_copies=False)
    start_priced_orders(records, read_table(spark, table(data_dir, "course_catalog")), f"{base}/out",
                        f"{base}/checkpoint").awaitTermination()
    return all_rows(spark, f"{base}/out/orders")


# DuckDB statement over the same tables, stating what the query returns.
PRICED_ORDERS_SQL = "WITH" + COURSE_RECORDS_SQL + "," + duck_course_parse("records WHERE value IS NOT NULL", PAID_FIELDS) + """,
prices AS (SELECT name, min(course_id) AS course_id, arg_min(money, course_id) AS list_price FROM course_catalog GROUP BY name)
SELECT "partition", "offset", id, p.name, money, ts, course_id, list_price
FROM parsed p LEFT JOIN prices ON prices.name = p.name WHERE good
"""
