"""Change capture of the sharded order tables.

``shop_orders`` holds the rows of the captured tables when capture starts
(with ``db_name`` and ``table_name``), and ``order_changes`` their change
log in envelope form, ordered by ``lsn``.  Rows sharing an ``lsn`` are
replays of one change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from rillet.operators import cdc
from rillet.operators.records import rows_to_string_json
from rillet.session import exists, read_lines, work_dir, write_marker
from rillet.sinks.changelog import SNAPSHOTS, batch_ids, batch_writer, latest_snapshot, rows_after
from rillet.sources import kafka
from rillet.sources.files import read_table, stream_table
from rillet.plans import table

# Encodings of the order row's temporal columns: epoch days, epoch ms,
# epoch µs, ISO UTC text and epoch ns.  ``slot_us`` is a time of day and
# stays a number.
ORDER_TIME_ENCODINGS = {
    "order_date": "days",
    "created_at": "ms",
    "updated_at": "us",
    "paid_at": "zoned",
    "synced_ns": "ns",
}

ORDER_KEY = "order_id"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table(data_dir, "order_changes"))


def cdc_filter_tables_query(spark: SparkSession, data_dir: str,
                            databases: str = "shop_east,shop_west",
                            tables: str = r"shop_east\.orders_[01],shop_west\..*") -> DataFrame:
    """Changes of the matching databases and tables: ``(lsn, db, table, op)``."""
    kept = cdc.filter_tables(cdc.live_changes(_changes(spark, data_dir)), databases, tables)
    v = F.col("value")
    return kept.select("lsn", v["source"]["db"].alias("db"), v["source"]["table"].alias("table"),
                       v["op"].alias("op"))


def rows_to_string_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured row as a JSON object of string values keyed by column label."""
    rows = read_table(spark, table(data_dir, "shop_orders"))
    return rows_to_string_json(rows, keep=(ORDER_KEY,))


def flat_changes(changes: DataFrame) -> DataFrame:
    """Flattened changes with ``has_data`` and ``data_*`` columns."""
    return cdc.expand(cdc.flatten(cdc.live_changes(changes), ORDER_KEY), "data", "data_", flag="has_data")


def cdc_flatten_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change record flattened to key, op, image, table and change time."""
    return flat_changes(_changes(spark, data_dir))


def cdc_normalize_temporals_query(spark: SparkSession, data_dir: str, zone: str = cdc.DEFAULT_ZONE) -> DataFrame:
    """After images with their dates and times rendered as text."""
    ch = cdc.live_changes(_changes(spark, data_dir)).where(F.col("value.after").isNotNull())
    image_type = ch.schema["value"].dataType["after"].dataType
    norm = cdc.normalize_temporals(F.col("value.after"), image_type, ORDER_TIME_ENCODINGS, zone)
    out = ch.select("lsn", norm.alias("a"))
    return out.select("lsn", *[F.col("a")[c].alias(c) for c in
                               ("order_date", "created_at", "updated_at", "paid_at", "synced_ns", "slot_us")])


def cdc_change_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per database, table, operation and hour."""
    return cdc.change_counts(_changes(spark, data_dir))


def cdc_capture_lag_query(spark: SparkSession, data_dir: str, late_ms: int = 60_000) -> DataFrame:
    """How far capture trails the database, per database and table."""
    return cdc.capture_lag(_changes(spark, data_dir), late_ms)


def source_cdc_snapshot_query(spark: SparkSession, data_dir: str, databases: str = "shop_.*",
                              tables: str = ".*") -> DataFrame:
    """Snapshot records of the captured rows of the matching tables."""
    snap = cdc.snapshot_changes(read_table(spark, table(data_dir, "shop_orders")), ORDER_KEY,
                                databases=databases, tables=tables)
    image = snap.schema["after"].dataType.fieldNames()
    return snap.select(ORDER_KEY, "op", "db", "table",
                       *[F.col("after")[c].alias(c) for c in image if c != ORDER_KEY])


def change_columns(changes: DataFrame) -> DataFrame:
    """Change records as flat columns, both images included, tombstones skipped."""
    v = F.col("value")
    flat = cdc.live_changes(changes).select(
        "lsn",
        F.col("key")[ORDER_KEY].alias(ORDER_KEY),
        v["op"].alias("op"),
        v["source"]["db"].alias("db"),
        v["source"]["table"].alias("table"),
        v["source"]["ts_ms"].alias("source_ts_ms"),
        v["ts_ms"].alias("ts_ms"),
        v["before"].alias("before"),
        v["after"].alias("after"),
    )
    return cdc.expand(cdc.expand(flat, "before", "before_", "has_before"), "after", "after_", "has_after")


def _start(writer, checkpoint: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_change_source(spark: SparkSession, changes_path: str, output_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        interval: str = "3 seconds", image_type: StructType | None = None) -> StreamingQuery:
    """Stream the change log to Parquet as flat change columns (exactly once
    through the file sink's commit log).

    A log of JSON text, bare or wrapped as ``{schema, payload}``, is unwrapped and
    typed by ``image_type``, the type of the tables' rows."""
    changes = stream_table(spark, changes_path, max_files_per_trigger=max_files_per_trigger)
    if isinstance(changes.schema["value"].dataType, StringType):
        changes = cdc.envelopes_from_json(changes, image_type, StructType([image_type[ORDER_KEY]]))
    writer = change_columns(changes).writeStream.format("parquet").option("path", output_path)
    return _start(writer, checkpoint, available_now, interval)


def source_cdc_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the change stream over ``order_changes`` and read what it wrote."""
    base = work_dir(spark, "cdc_changes")
    q = start_change_source(spark, table(data_dir, "order_changes"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def capture_records(flat: DataFrame, image_type, zone: str) -> DataFrame:
    """``(pk, op, table, ts, data)`` with the image's times rendered as text."""
    return flat.select("pk", "op", "table", "ts",
                       cdc.normalize_temporals(F.col("data"), image_type, ORDER_TIME_ENCODINGS, zone).alias("data"))


def capture_json(records: DataFrame) -> DataFrame:
    """Serialise capture records as JSON text with fields pk, op, data, table, ts."""
    rec = F.struct("pk", "op", "data", "table", "ts")
    return records.select(F.to_json(rec, {"ignoreNullFields": "false"}).alias("value"))


def start_capture_job(spark: SparkSession, snapshot_rows: DataFrame, changes_path: str, output_path: str,
                      checkpoint: str, databases: str = ".*", tables: str = ".*", zone: str = cdc.DEFAULT_ZONE,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit the snapshot of the matching tables, then stream their changes.

    The snapshot is written once, before the change stream starts, to
    ``<output>/snapshot``; on a restart it is not written again and the
    change stream resumes from its checkpoint into ``<output>/changes``.
    Both hold one JSON record per line.
    """
    changes = stream_table(spark, changes_path, max_files_per_trigger=max_files_per_trigger)
    image_type = changes.schema["value"].dataType["after"].dataType
    snap_dir = f"{output_path}/snapshot"
    if not exists(spark, f"{snap_dir}/_SUCCESS"):
        mark_snapshot_start(spark, output_path)
        snap = cdc.snapshot_changes(snapshot_rows, ORDER_KEY, databases=databases, tables=tables)
        image = F.struct(*[F.col("after")[f].cast(image_type[f].dataType).alias(f) for f in image_type.fieldNames()])
        flat = snap.select(F.col(ORDER_KEY).alias("pk"), "op", "table", F.lit(None).cast("long").alias("ts"),
                           image.alias("data"))
        capture_json(capture_records(flat, image_type, zone)).write.mode("overwrite").text(snap_dir)
    live = cdc.filter_tables(cdc.live_changes(changes), databases, tables)
    out = capture_json(capture_records(cdc.flatten(live, ORDER_KEY), image_type, zone))
    writer = out.writeStream.format("text").option("path", f"{output_path}/changes")
    return _start(writer, checkpoint, available_now, "3 seconds")


def mark_snapshot_start(spark: SparkSession, output_path: str) -> int:
    """Record the time just before the snapshot scan (epoch ms) and return it.

    A change stream read from a topic starts from this time
    (:func:`snapshot_start_ms` with ``start_timestamp_ms`` of
    :func:`rillet.sources.kafka.read_topic`), so no change made during the
    scan is missed; changes the snapshot already holds may repeat, which
    keyed consumers absorb.
    """
    import time

    started = int(time.time() * 1000)
    write_marker(spark, f"{output_path}/_snapshot_started_ms", str(started))
    return started


def snapshot_start_ms(spark: SparkSession, output_path: str) -> int | None:
    """The recorded snapshot start time, if the snapshot was taken."""
    lines = read_lines(spark, f"{output_path}/_snapshot_started_ms")
    return int(lines[0]) if lines else None


def read_capture_records(spark: SparkSession, output_path: str, image_type) -> DataFrame:
    """Parse a capture job's JSON lines back into flat columns."""
    data_type = cdc.normalize_schema(image_type, ORDER_TIME_ENCODINGS)
    schema = f"pk bigint, op string, data {data_type.simpleString()}, table string, ts bigint"
    lines = spark.read.text([f"{output_path}/snapshot", f"{output_path}/changes"])
    rec = lines.select(F.from_json("value", schema).alias("r")).select("r.*")
    return cdc.expand(rec.select("pk", "op", "table", "ts", "data"), "data", "data_", flag="has_data")


def cdc_capture_job_query(spark: SparkSession, data_dir: str, databases: str = "shop_.*",
                          tables: str = ".*", zone: str = cdc.DEFAULT_ZONE) -> DataFrame:
    """Run the capture job over ``shop_orders`` and ``order_changes`` and read its records."""
    base = work_dir(spark, "cdc_capture_job")
    snapshot = read_table(spark, table(data_dir, "shop_orders"))
    changes_path = table(data_dir, "order_changes")
    q = start_capture_job(spark, snapshot, changes_path, f"{base}/out", f"{base}/checkpoint",
                          databases, tables, zone)
    q.awaitTermination()
    image_type = read_table(spark, changes_path).schema["value"].dataType["after"].dataType
    return read_capture_records(spark, f"{base}/out", image_type)


def start_mirror_job(spark: SparkSession, snapshot_rows: DataFrame, changes_path: str, output_path: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a copy of the captured tables: load the snapshot once, then
    record each micro-batch's live changes in its own ``batch=<id>`` folder
    (overwritten on replay).  :func:`read_mirror` merges them in log order,
    so replays and restarts leave the same table."""
    base_dir = f"{output_path}/base"
    if not exists(spark, f"{base_dir}/_SUCCESS"):
        snapshot_rows.write.mode("overwrite").parquet(base_dir)
    changes = stream_table(spark, changes_path, max_files_per_trigger=max_files_per_trigger)
    writer = cdc.live_changes(changes).writeStream.foreachBatch(batch_writer(f"{output_path}/changes"))
    return _start(writer, checkpoint, available_now, "3 seconds")


def _mirror_events(spark: SparkSession, output_path: str, through: int | None = None) -> DataFrame:
    changes_path = f"{output_path}/changes"
    snap, upto = latest_snapshot(spark, changes_path)
    changes = rows_after(spark, changes_path, upto, through=through)
    if snap is not None:
        start = spark.read.parquet(snap)
    else:
        base = spark.read.parquet(f"{output_path}/base")
        image_type = (changes.schema["value"].dataType["after"].dataType if changes is not None
                      else StructType([f for f in base.schema.fields if f.name not in ("db_name", "table_name")]))
        start = cdc.base_events(base, image_type, ORDER_KEY)
    if changes is None:
        return start
    return cdc.last_events(start, changes.drop("batch"), ORDER_KEY)


def read_mirror(spark: SparkSession, output_path: str) -> DataFrame:
    """The current copy: the snapshot (or newest compacted events) with
    every later recorded change applied in log order."""
    return cdc.current_rows(_mirror_events(spark, output_path), ORDER_KEY)


def compact_mirror(spark: SparkSession, output_path: str) -> int:
    """Fold the recorded changes into the last event per key, tombstones
    of deletes and truncates included, so later replays of older changes
    still lose; returns the last folded micro-batch id."""
    changes_path = f"{output_path}/changes"
    ids = batch_ids(spark, changes_path)
    if not ids:
        return -1
    events = _mirror_events(spark, output_path, through=ids[-1])
    events.write.mode("overwrite").parquet(f"{changes_path}/{SNAPSHOTS}/upto={ids[-1]}")
    return ids[-1]


def cdc_mirror_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mirror job over ``shop_orders`` and ``order_changes`` and read the copy."""
    base = work_dir(spark, "cdc_mirror_job")
    q = start_mirror_job(spark, read_table(spark, table(data_dir, "shop_orders")),
                         table(data_dir, "order_changes"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_mirror(spark, f"{base}/out")


def topic_messages(changes: DataFrame, zone: str = cdc.DEFAULT_ZONE, keep_lsn: bool = False) -> DataFrame:
    """Change messages: key the order id as text, value the JSON record with
    pk, op, table, ts and the time-normalised data, and ``lsn`` as the
    replay-stable record id (also kept as ``_lsn`` with ``keep_lsn``)."""
    image_type = changes.schema["value"].dataType["after"].dataType
    flat = cdc.flatten(cdc.live_changes(changes), ORDER_KEY)
    rec = F.struct(F.col("pk"), F.col("op"), F.col("table"), F.col("ts"),
                   cdc.normalize_temporals(F.col("data"), image_type, ORDER_TIME_ENCODINGS, zone).alias("data"))
    out = flat.select("lsn", F.col("pk").cast("string").alias("key"),
                      F.to_json(rec, {"ignoreNullFields": "false"}).alias("value"))
    if keep_lsn:
        out = out.withColumn("_lsn", F.col("lsn"))
    return kafka.to_messages(out, "value", key_col="key", record_id_col="lsn",
                             keep=("_lsn",) if keep_lsn else ())


def ordered_publisher(sink_format: str = "kafka", sink_options: dict[str, str] | None = None,
                      partitions: int | None = None):
    """A ``foreachBatch`` function that writes change messages so that each
    key's messages leave in ``lsn`` order: one task per key, sorted by
    ``lsn`` within the task, and micro-batches one after another."""

    def write(batch: DataFrame, batch_id: int) -> None:
        n = partitions or int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = batch.repartition(n, "key").sortWithinPartitions("key", "_lsn").drop("_lsn")
        ordered.write.format(sink_format).options(**(sink_options or {})).mode("append").save()

    return write


def start_change_publisher(spark: SparkSession, changes_path: str, checkpoint: str, sink_format: str = "kafka",
                           sink_options: dict[str, str] | None = None, zone: str = cdc.DEFAULT_ZONE,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish change messages keyed by order id.

    With the Kafka sink, messages of one key land in one partition (the
    default partitioner hashes the key) and are written in ``lsn`` order
    (:func:`ordered_publisher`), so consumers see each row's changes in
    log order.  Delivery is at least once; every message carries its
    ``lsn`` as the ``record_id`` header for readers to drop repeats
    (:func:`rillet.sources.kafka.drop_repeated_record_ids`).
    """
    changes = stream_table(spark, changes_path, max_files_per_trigger=max_files_per_trigger)
    messages = topic_messages(changes, zone, keep_lsn=True)
    writer = messages.writeStream.foreachBatch(ordered_publisher(sink_format, sink_options))
    return _start(writer, checkpoint, available_now, "3 seconds")

# DuckDB statements over the same tables, stating what the queries return.
_IMAGE_FIELDS = ["order_id", "customer_id", "item", "qty", "amount", "status", "order_date", "created_at",
                 "updated_at", "paid_at", "synced_ns", "slot_us", "note"]


def _duck_floor_div(x: str, d: int) -> str:
    return f"(({x}) - ((({x}) % {d}) + {d}) % {d}) // {d}"


def _duck_time_text(expr: str, field: str) -> str:
    """DuckDB text of one image field, rendered as the capture job renders it."""
    fmt = "'%Y-%m-%d %H:%M:%S'"
    if field == "order_date":
        return f"strftime(DATE '1970-01-01' + CAST({expr} AS INTEGER), '%Y-%m-%d')"
    if field == "created_at":
        return f"strftime(make_timestamp(CAST({_duck_floor_div(expr, 1000)} AS BIGINT) * 1000000), {fmt})"
    if field == "updated_at":
        return f"strftime(make_timestamp(CAST({_duck_floor_div(expr, 1000000)} AS BIGINT) * 1000000), {fmt})"
    if field == "synced_ns":
        return f"strftime(make_timestamp(CAST({_duck_floor_div(expr, 1000000000)} AS BIGINT) * 1000000), {fmt})"
    if field == "paid_at":
        return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:"
                f"[0-9]{{2}}(\\.[0-9]+)?Z') THEN strftime(timezone('Asia/Shanghai', "
                f"timezone('UTC', strptime(substr({expr}, 1, 19), '%Y-%m-%dT%H:%M:%S'))), {fmt}) END")
    return expr


def _duck_image_columns(image: str, prefix: str, normalize: bool) -> str:
    cols = []
    for f in _IMAGE_FIELDS:
        expr = f"({image}).{f}"
        cols.append(f"{_duck_time_text(expr, f) if normalize else expr} AS {prefix}{f}")
    return ", ".join(cols)


_LIVE = "live AS (SELECT * FROM order_changes WHERE value IS NOT NULL)"
_DATA = "CASE WHEN value.op IN ('c', 'r', 'u') THEN value.after WHEN value.op = 'd' THEN value.before END"

CDC_FILTER_TABLES_SQL = f"""
WITH {_LIVE}
SELECT lsn, value.source.db AS db, value.source."table" AS "table", value.op AS op FROM live
WHERE regexp_full_match(value.source.db, '(shop_east)|(shop_west)')
  AND regexp_full_match(value.source.db || '.' || value.source."table", '(shop_east\\.orders_[01])|(shop_west\\..*)')
"""

CDC_FLATTEN_SQL = f"""
WITH {_LIVE}, flat AS (SELECT lsn, key.order_id AS pk, value.op AS op, value.source."table" AS "table",
                             value.source.db AS db, value.source.ts_ms AS ts, {_DATA} AS data FROM live)
SELECT lsn, pk, op, "table", db, ts, data IS NOT NULL AS has_data, {_duck_image_columns("data", "data_", False)}
FROM flat
"""

CDC_NORMALIZE_TEMPORALS_SQL = f"""
WITH {_LIVE}
SELECT lsn, {_duck_time_text("value.after.order_date", "order_date")} AS order_date,
       {_duck_time_text("value.after.created_at", "created_at")} AS created_at,
       {_duck_time_text("value.after.updated_at", "updated_at")} AS updated_at,
       {_duck_time_text("value.after.paid_at", "paid_at")} AS paid_at,
       {_duck_time_text("value.after.synced_ns", "synced_ns")} AS synced_ns,
       value.after.slot_us AS slot_us
FROM live WHERE value.after IS NOT NULL
"""

CDC_CHANGE_COUNTS_SQL = f"""
WITH {_LIVE}
SELECT value.source.db AS db, value.source."table" AS "table", value.op AS op,
       strftime(epoch_ms(value.source.ts_ms), '%Y%m%d%H') AS hour, CAST(count(DISTINCT lsn) AS BIGINT) AS changes
FROM live GROUP BY 1, 2, 3, 4
"""

SOURCE_CDC_SNAPSHOT_SQL = """
SELECT order_id, 'r' AS op, db_name AS db, table_name AS "table", customer_id, item, qty, amount, status,
       order_date, created_at, updated_at, paid_at, synced_ns, slot_us, note
FROM shop_orders
WHERE regexp_full_match(db_name, '(shop_.*)') AND regexp_full_match(db_name || '.' || table_name, '(.*)')
"""

SOURCE_CDC_CHANGES_SQL = f"""
WITH {_LIVE}
SELECT lsn, key.order_id AS order_id, value.op AS op, value.source.db AS db, value.source."table" AS "table",
       value.source.ts_ms AS source_ts_ms, value.ts_ms AS ts_ms,
       value.before IS NOT NULL AS has_before, {_duck_image_columns("value.before", "before_", False)},
       value.after IS NOT NULL AS has_after, {_duck_image_columns("value.after", "after_", False)}
FROM live
"""

_SNAPSHOT_IMAGE = "{" + ", ".join(f"'{f}': {f}" for f in _IMAGE_FIELDS) + "}"

CDC_CAPTURE_JOB_SQL = f"""
WITH {_LIVE}, records AS (
    SELECT order_id AS pk, 'r' AS op, table_name AS "table", CAST(NULL AS BIGINT) AS ts, {_SNAPSHOT_IMAGE} AS data
    FROM shop_orders WHERE regexp_full_match(db_name, '(shop_.*)')
    UNION ALL
    SELECT key.order_id, value.op, value.source."table", value.source.ts_ms, {_DATA}
    FROM live WHERE regexp_full_match(value.source.db, '(shop_.*)')
)
SELECT pk, op, "table", ts, data IS NOT NULL AS has_data, {_duck_image_columns("data", "data_", True)}
FROM records
"""

CDC_MIRROR_JOB_SQL = f"""
WITH live AS (
    SELECT * FROM order_changes WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY lsn) = 1
), events AS (
    SELECT order_id, CAST(NULL AS BIGINT) AS lsn, false AS deleted, db_name, table_name, {_SNAPSHOT_IMAGE} AS img
    FROM shop_orders
    UNION ALL
    SELECT key.order_id, lsn, value.op = 'd', value.source.db, value.source."table", value.after
    FROM live WHERE value.op = 'd' OR (value.op IN ('c', 'r', 'u') AND value.after IS NOT NULL)
), last AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST) = 1
), truncated AS (
    SELECT value.source.db AS db_name, value.source."table" AS table_name, max(lsn) AS at_lsn
    FROM live WHERE value.op = 't' GROUP BY 1, 2
)
SELECT l.order_id, l.db_name, l.table_name,
       {", ".join(f"l.img.{f} AS {f}" for f in _IMAGE_FIELDS if f != "order_id")}
FROM last l LEFT JOIN truncated t ON l.db_name = t.db_name AND l.table_name = t.table_name
WHERE NOT l.deleted AND (t.at_lsn IS NULL OR (l.lsn IS NOT NULL AND l.lsn > t.at_lsn))
"""

CDC_CAPTURE_LAG_SQL = """
WITH live AS (
    SELECT * FROM order_changes WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY lsn) = 1
), lags AS (
    SELECT value.source.db AS db, value.source."table" AS "table", value.ts_ms - value.source.ts_ms AS lag_ms
    FROM live
)
SELECT db, "table", CAST(count(*) AS BIGINT) AS changes, max(lag_ms) AS max_lag_ms,
       CAST(count(*) FILTER (WHERE lag_ms > 60000) AS BIGINT) AS late_changes
FROM lags GROUP BY db, "table"
"""
