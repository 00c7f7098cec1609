"""Queries over the course-order topic.

The ``course_events`` table holds recorded messages in the Kafka source's
schema.  Rows with equal ``(topic, partition, offset)`` are copies of one
record; a message sent again at a later offset is a separate record until
:func:`kafka_dedup_replays_query` folds it away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.jsonfields import field_value, parse_json_object, typed_fields, with_parsed_json
from rillet.functions.temporal import epoch_pattern
from rillet.operators.aggregate import count_by_json_field
from rillet.operators.records import COURSE_FIELDS, course_json_to_rows
from rillet.sources import kafka
from rillet.sources.files import read_table
from rillet.plans import table

COURSE_TOPIC = "course-orders"


def course_records(spark: SparkSession, data_dir: str, with_values_only: bool = True) -> DataFrame:
    """Distinct records of the course-order topic, optionally without tombstones.

    Copies of a record are identical, so tombstones are dropped before the
    copies are folded and never reach the shuffle.
    """
    df = read_table(spark, table(data_dir, "course_events"))
    if with_values_only:
        df = df.where(F.col("value").isNotNull())
    return kafka.topic_records(df, COURSE_TOPIC)


def source_kafka_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(partition, offset, value)`` of every record of the course topic."""
    return kafka.value_text(course_records(spark, data_dir, with_values_only=False))


def source_kafka_from_timestamp_query(spark: SparkSession, data_dir: str,
                                      start_ms: int = 1773532800000) -> DataFrame:
    """Replay of the course topic from the first record at or after ``start_ms``."""
    recs = course_records(spark, data_dir, with_values_only=False)
    return kafka.value_text(kafka.seek_from_timestamp(recs, start_ms),
                            keep=("partition", "offset", "timestamp"))


def topic_offset_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and time ranges of every topic partition in ``course_events``."""
    return kafka.topic_offset_ranges(read_table(spark, table(data_dir, "course_events")))


def json_to_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null ``course_events`` row parsed as a course order."""
    df = read_table(spark, table(data_dir, "course_events")).where(F.col("value").isNotNull())
    df = df.withColumn("value", F.col("value").cast("string"))
    return course_json_to_rows(df, "value", keep=("topic", "partition", "offset"))


def bad_course_messages(records: DataFrame) -> DataFrame:
    """Records whose value is not a valid course-order JSON object."""
    text = records.withColumn("value", F.col("value").cast("string"))
    staged = with_parsed_json(text, "value", ["partition", "offset", "value"])
    _, bad = typed_fields(COURSE_FIELDS)
    return staged.where(bad).select("partition", "offset", "value")


def count_by_json_field_query(spark: SparkSession, data_dir: str, field: str = "os") -> DataFrame:
    """Rows of ``course_events`` per value of one JSON field (identical rows each count)."""
    df = read_table(spark, table(data_dir, "course_events")).where(F.col("value").isNotNull())
    return count_by_json_field(df.select(F.col("value").cast("string").alias("value")), field)


def kafka_dedup_replays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message of the course topic, from its first record."""
    first = kafka.first_copy_of_each_message(course_records(spark, data_dir))
    return first.select("partition", "offset", F.col("value").cast("string").alias("value"))


def topic_replays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the course topic: records with a value and how many
    of them repeat a message sent earlier (``partition, records, replays``).

    First copies come from a grouped minimum (partial aggregation keeps a
    much-repeated message cheap); the replays are the records without a
    first copy at their ``(partition, offset)``, an anti-join on unique keys.
    """
    recs = course_records(spark, data_dir).select("partition", "offset", "key", "value", "timestamp")
    first = kafka.first_copy_of_each_message(recs).select("partition", "offset")
    replays = recs.join(first, ["partition", "offset"], "left_anti").groupBy("partition").agg(
        F.count(F.lit(1)).alias("replays"))
    totals = recs.groupBy("partition").agg(F.count(F.lit(1)).alias("records"))
    return totals.join(replays, "partition", "left").select(
        "partition", "records", F.coalesce("replays", F.lit(0)).cast("long").alias("replays"))


def event_ms(text_col: str = "value"):
    """The top-level ``ts`` field of JSON object text as BIGINT, else null."""
    parsed, is_object = parse_json_object(F.col(text_col))
    return F.when(is_object, field_value(parsed, "ts", "bigint"))


def late_course_orders_query(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Records whose event time ``ts`` lags their record time by more than ``delay_ms``."""
    recs = course_records(spark, data_dir).withColumn("value", F.col("value").cast("string"))
    out = recs.select("partition", "offset", event_ms().alias("ts"),
                      F.unix_millis("timestamp").alias("record_ms"))
    out = out.where(F.col("ts").isNotNull()).withColumn("lag_ms", F.col("record_ms") - F.col("ts"))
    return out.where(F.col("lag_ms") > F.lit(delay_ms)).select("partition", "offset", "ts", "lag_ms")


REVENUE_FIELDS = [("categoryId", "int", 0), ("money", "double", 0.0), ("ts", "bigint", None)]


def revenue_rows(records: DataFrame) -> DataFrame:
    """``(hour, categoryId, money)`` of records that parse and carry a ts."""
    text = records.select(F.col("value").cast("string").alias("value"))
    cols, bad = typed_fields(REVENUE_FIELDS)
    parsed = with_parsed_json(text, "value", []).select(*cols, bad.alias("bad"))
    parsed = parsed.where(~F.col("bad") & F.col("ts").isNotNull())
    return parsed.select(epoch_pattern("ts", "ms", "yyyyMMddHH").alias("hour"), "categoryId", "money")


def hourly_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "categoryId").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("revenue")
    )


def start_hourly_revenue(spark: SparkSession, records: DataFrame, output_path: str, checkpoint: str,
                         delay: str = "1 hour", trigger: dict | None = None):
    """Stream orders and revenue per event-time hour and category.

    The record time carries a watermark (``delay``), so hours that the
    watermark has passed are known to be complete in the output; the
    grouping is on the hour text rather than an event-time window, so the
    state keeps every hour and late orders still update their own hour.
    Changed totals are written per micro-batch (update mode); read them
    with :func:`read_hourly_revenue`.
    """
    from rillet.sinks.changelog import batch_writer

    tracked = records.where(F.col("value").isNotNull()).withWatermark("timestamp", delay)
    totals = hourly_revenue(revenue_rows(tracked))
    writer = (totals.writeStream.outputMode("update").foreachBatch(batch_writer(output_path))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_hourly_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    from rillet.sinks.changelog import latest_per_key

    return latest_per_key(spark, output_path, ["hour", "categoryId"]).select(
        "hour", "categoryId", "orders", "revenue")


def hourly_course_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per event-time hour and category, late orders included."""
    return hourly_revenue(revenue_rows(course_records(spark, data_dir)))


def course_json_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-topic records that are not valid course-order messages."""
    return bad_course_messages(course_records(spark, data_dir))


# DuckDB statements over the same tables, stating what the queries return.
# ``duck_course_parse`` builds the shared parsing step: a record is good
# when its text is one JSON object whose present, non-null fields convert.
def duck_course_parse(source: str, fields: list[tuple[str, str, object]] = COURSE_FIELDS,
                      keep: str = 'topic, "partition", "offset", "timestamp"') -> str:
    duck_types = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}
    conv = ",\n           ".join(
        f"TRY_CAST(json_extract_string(j, '$.{n}') AS {duck_types[t]}) AS c_{n}, "
        f"coalesce(json_type(json_extract(j, '$.{n}')) <> 'NULL', false) AS p_{n}"
        for n, t, _ in fields
    )
    good = " AND ".join(f"NOT (p_{n} AND c_{n} IS NULL)" for n, _, _ in fields)
    typed = ", ".join(
        f"CASE WHEN good THEN {f'coalesce(c_{n}, {d})' if d is not None else f'c_{n}'} END AS {n}"
        for n, _, d in fields
    )
    return f"""
src AS (SELECT {keep}, decode(value) AS txt FROM {source}),
valid AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM src),
conv AS (
    SELECT {keep}, txt, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
           {conv}
    FROM valid
),
checked AS (SELECT *, is_obj AND {good} AS good FROM conv),
parsed AS (SELECT {keep}, txt, good, {typed} FROM checked)"""


COURSE_RECORDS_SQL = """
records AS (
    SELECT * FROM course_events WHERE topic = 'course-orders'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
)"""

SOURCE_KAFKA_VALUES_SQL = "WITH" + COURSE_RECORDS_SQL + """
SELECT "partition", "offset", decode(value) AS value FROM records
"""

SOURCE_KAFKA_FROM_TIMESTAMP_SQL = "WITH" + COURSE_RECORDS_SQL + """,
starts AS (
    SELECT "partition", min("offset") AS start FROM records
    WHERE epoch_ms("timestamp") >= 1773532800000 GROUP BY "partition"
)
SELECT r."partition", r."offset", r."timestamp", decode(r.value) AS value
FROM records r JOIN starts s ON r."partition" = s."partition" AND r."offset" >= s.start
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM course_events GROUP BY topic, "partition"
"""

JSON_TO_ROWS_SQL = "WITH" + duck_course_parse("course_events WHERE value IS NOT NULL") + """
SELECT topic, "partition", "offset", categoryId, description, id, ip, name, money, os, status, ts, NOT good AS bad
FROM parsed
"""

COUNT_BY_JSON_FIELD_SQL = """
WITH src AS (SELECT decode(value) AS txt FROM course_events WHERE value IS NOT NULL),
valid AS (SELECT CASE WHEN json_valid(txt) THEN txt END AS j FROM src)
SELECT CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN json_extract_string(j, '$.os') END AS os,
       CAST(count(*) AS BIGINT) AS cnt
FROM valid GROUP BY 1
"""

KAFKA_DEDUP_REPLAYS_SQL = "WITH" + COURSE_RECORDS_SQL + """
SELECT "partition", "offset", decode(value) AS value FROM records WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1
"""

LATE_COURSE_ORDERS_SQL = "WITH" + COURSE_RECORDS_SQL + "," + duck_course_parse(
    "records WHERE value IS NOT NULL", [("ts", "bigint", None)], keep='"partition", "offset", "timestamp"') + """
SELECT "partition", "offset", c_ts AS ts, epoch_ms("timestamp") - c_ts AS lag_ms
FROM checked WHERE is_obj AND c_ts IS NOT NULL AND epoch_ms("timestamp") - c_ts > 5000
"""

HOURLY_COURSE_REVENUE_SQL = "WITH" + COURSE_RECORDS_SQL + "," + duck_course_parse(
    "records WHERE value IS NOT NULL", REVENUE_FIELDS, keep='"partition", "offset"') + """
SELECT strftime(epoch_ms(ts), '%Y%m%d%H') AS hour, categoryId, CAST(count(*) AS BIGINT) AS orders,
       sum(money) AS revenue
FROM parsed WHERE good AND ts IS NOT NULL GROUP BY 1, 2
"""

COURSE_JSON_QUARANTINE_SQL = "WITH" + COURSE_RECORDS_SQL + "," + duck_course_parse(
    "records WHERE value IS NOT NULL", keep='"partition", "offset"') + """
SELECT "partition", "offset", txt AS value FROM parsed WHERE NOT good
"""

TOPIC_REPLAYS_SQL = "WITH" + COURSE_RECORDS_SQL + """,
ranked AS (
    SELECT "partition", row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM records WHERE value IS NOT NULL
)
SELECT "partition", CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS replays
FROM ranked GROUP BY "partition"
"""
