"""Message-topic sources and transforms over records in Kafka's schema.

``read_topic`` opens a topic with Spark's Kafka source.  The transforms
take any DataFrame with that source's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``,
``headers``), whether it comes from a broker or from recorded messages in
a table, and work on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID_HEADER = "record_id"


def source_options(servers: str, topic: str, group: str | None = None,
                   start_timestamp_ms: int | None = None,
                   extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source reading one topic.

    Reading starts at the latest offset.  With ``start_timestamp_ms`` each
    partition instead starts at its first record whose timestamp is at or
    after that time; partitions without one start at the latest offset.
    This is a seek, not a filter.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "latest"}
    if group:
        opts["kafka.group.id"] = group
    if start_timestamp_ms is not None:
        opts.pop("startingOffsets")
        opts["startingTimestamp"] = str(int(start_timestamp_ms))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, group: str | None = None,
               start_timestamp_ms: int | None = None, streaming: bool = True,
               extra: dict[str, str] | None = None) -> DataFrame:
    """Open a topic with Spark's Kafka source (needs the Kafka connector)."""
    opts = source_options(servers, topic, group, start_timestamp_ms, extra)
    if not streaming:
        opts.pop("startingOffsets", None)
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**opts).load()


def topic_records(df: DataFrame, topic: str | None = None, drop_copies: bool = True) -> DataFrame:
    """Records of one topic; rows with equal (topic, partition, offset) are
    copies of one record and are kept once."""
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if drop_copies:
        df = df.dropDuplicates(["topic", "partition", "offset"])
    return df


def value_text(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``keep`` columns and the value decoded from UTF-8 (null stays null)."""
    return df.select(*keep, F.col("value").cast("string").alias("value"))


def seek_from_timestamp(df: DataFrame, start_ms: int) -> DataFrame:
    """Each partition from its first record with timestamp at or after
    ``start_ms``, including later records with older timestamps.

    The start offset per partition is a grouped minimum: one row per topic
    partition, a size bounded by the topic's partition count, so it is
    broadcast to the records.
    """
    start = F.timestamp_millis(F.lit(int(start_ms)))
    starts = (
        df.where(F.col("timestamp") >= start)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    return (
        df.join(F.broadcast(starts), ["topic", "partition"])
        .where(F.col("offset") >= F.col("_start"))
        .drop("_start")
    )


def first_copy_of_each_message(df: DataFrame) -> DataFrame:
    """Keep one record per message: records with equal key and value bytes
    (null keys equal) are the same message, and the record with the
    smallest ``(timestamp, partition, offset)`` is kept."""
    first = df.groupBy("key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    )
    return first.select(
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "key",
        "value",
        F.col("_first.timestamp").alias("timestamp"),
    )


def drop_repeats_within(df: DataFrame, delay: str) -> DataFrame:
    """Streaming form of :func:`first_copy_of_each_message`: drop a message
    that arrives again within ``delay`` of its first copy.

    The watermark follows the time of arrival, not the record time, so a first
    copy that comes late is kept however old its record is."""
    return (df.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", delay)
            .dropDuplicatesWithinWatermark(["key", "value"]).drop("_arrived"))


def with_event_time(df: DataFrame, delay: str, column: str = "timestamp") -> DataFrame:
    """Track event time on the record timestamp, allowing ``delay`` of lateness.

    A watermark only bounds state of later stateful operators; rows pass
    through unchanged, so late records are not dropped here.
    """
    return df.withColumn("event_time", F.col(column)).withWatermark("event_time", delay)


def topic_offset_ranges(df: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct records and the
    first and last record time."""
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def to_messages(df: DataFrame, value_col: str, key_col: str | None = None,
                record_id_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows for Spark's Kafka sink: ``key``, ``value`` as UTF-8 bytes
    and, with ``record_id_col``, a ``record_id`` header that stays the same
    when the row is written again after a retry.  ``keep`` columns are
    carried along (drop them before the sink)."""
    key = F.col(key_col).cast("string").cast("binary") if key_col else F.lit(None).cast("binary")
    cols = [key.alias("key"), F.col(value_col).cast("string").cast("binary").alias("value")]
    if record_id_col:
        header = F.struct(F.lit(RECORD_ID_HEADER).alias("key"),
                          F.col(record_id_col).cast("string").cast("binary").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols, *keep)


def sink_options(servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink writing one topic (at least once)."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra or {})
    return opts


def record_id(df: DataFrame) -> DataFrame:
    """Add ``record_id`` from the message header of that name (null if absent)."""
    hdr = F.filter("headers", lambda h: h["key"] == F.lit(RECORD_ID_HEADER))
    return df.withColumn("record_id", F.get(hdr, 0)["value"].cast("string"))


def drop_repeated_record_ids(df: DataFrame) -> DataFrame:
    """Reader side of the at-least-once sink: keep one message per record id,
    and every message that has none."""
    named = record_id(df)
    return named.where("record_id is not null").dropDuplicates(["record_id"]).unionByName(named.where("record_id is null"))
