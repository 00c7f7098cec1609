"""Publishing rows as topic messages and reading them back.

The Kafka sink gives at-least-once delivery.  Messages can carry a
replay-stable ``record_id`` header, and readers drop repeated ids
(:func:`read_messages`).  ``sink_format`` and ``sink_options`` default to
Spark's Kafka sink; any sink that accepts ``key``, ``value`` and
``headers`` columns can stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.records import COURSE_COLUMNS, rows_to_json
from rillet.sources import kafka
from rillet.sources.files import read_table, stream_table


def publish(messages: DataFrame, servers: str | None = None, topic: str | None = None,
            sink_format: str = "kafka", sink_options: dict[str, str] | None = None) -> None:
    """Write a batch of messages (``key``, ``value``[, ``headers``]) to a topic."""
    opts = kafka.sink_options(servers, topic) if sink_format == "kafka" else {}
    opts.update(sink_options or {})
    messages.write.format(sink_format).options(**opts).mode("append").save()


def start_publishing(messages: DataFrame, checkpoint: str, servers: str | None = None, topic: str | None = None,
                     sink_format: str = "kafka", sink_options: dict[str, str] | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of messages to a topic."""
    opts = kafka.sink_options(servers, topic) if sink_format == "kafka" else {}
    opts.update(sink_options or {})
    writer = (messages.writeStream.format(sink_format).options(**opts)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_messages(records: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Messages read back from a topic with key and value as text; with
    ``drop_repeats`` a repeated ``record_id`` header is kept once."""
    if drop_repeats:
        records = kafka.drop_repeated_record_ids(records)
    elif "headers" in records.columns:
        records = kafka.record_id(records)
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if "record_id" in records.columns:
        cols.append("record_id")
    return records.select(*cols)


def table_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One message per row: the text of ``value_col``, with a null key."""
    return kafka.to_messages(df, value_col)


def course_messages(orders: DataFrame) -> DataFrame:
    """Course orders as JSON messages with the fixed field order and a null
    key; the order id is kept as the record id."""
    js = rows_to_json(orders, COURSE_COLUMNS, keep=("id",), json_col="value")
    return kafka.to_messages(js, "value", record_id_col="id")


def stream_messages(records: DataFrame) -> DataFrame:
    """Topic records re-published with a null key; the record id is the
    source record's ``topic-partition-offset``, which a replay reproduces."""
    rid = F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    text = records.select(F.col("value").cast("string").alias("value"), rid.alias("rid"))
    return kafka.to_messages(text, "value", record_id_col="rid")


def feed_lines_messages(spark: SparkSession, lines_path: str) -> DataFrame:
    """Every feed line as one message with a null key."""
    return table_messages(read_table(spark, lines_path))


def course_topic_stream(spark: SparkSession, path: str, topic: str = "course-orders") -> DataFrame:
    """Recorded course-topic records with a value, read as a stream."""
    recs = kafka.topic_records(stream_table(spark, path), topic)
    return recs.where(F.col("value").isNotNull())
