"""Change-capture transforms: table filters, envelope flattening, time
normalisation, change counts and merging changes into a table copy.

A change record is ``key`` (the primary key struct) and ``value``, the
envelope ``STRUCT<op, before, after, source STRUCT<db, table, ts_ms, ...>,
ts_ms>``.  A null ``value`` is a tombstone.  Operation codes: ``r``
snapshot read, ``c`` insert, ``u`` update, ``d`` delete, ``t`` truncate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.functions.temporal import epoch_day_text, epoch_pattern, epoch_text, iso_utc_to_zone_text

# Change-capture logical type names of temporal columns and their encoding:
# days since the epoch, epoch milli-, micro- or nanoseconds, or ISO UTC text.
LOGICAL_TIME_TYPES = {
    "io.debezium.time.Date": "days",
    "io.debezium.time.Timestamp": "ms",
    "io.debezium.time.MicroTimestamp": "us",
    "io.debezium.time.NanoTimestamp": "ns",
    "io.debezium.time.ZonedTimestamp": "zoned",
}

DEFAULT_ZONE = "Asia/Shanghai"

UPSERT_OPS = ("c", "r", "u")


def anchored_any(patterns: str | list[str]) -> str:
    """One regex matching a whole name against any comma-separated pattern."""
    items = patterns.split(",") if isinstance(patterns, str) else list(patterns)
    items = [p for p in items if p != ""]
    return r"\A(?:" + "|".join(f"(?:{p})" for p in items) + r")\z"


def table_filter(db: Column, table: Column, databases: str | list[str], tables: str | list[str] = ".*") -> Column:
    """True when the database matches some database pattern and
    ``db.table`` some table pattern; patterns are case-sensitive and must
    match the whole name."""
    qualified = F.concat(db, F.lit("."), table)
    return db.rlike(anchored_any(databases)) & qualified.rlike(anchored_any(tables))


def filter_tables(changes: DataFrame, databases: str | list[str], tables: str | list[str] = ".*") -> DataFrame:
    """Change records of the matching databases and tables."""
    return changes.where(table_filter(F.col("value.source.db"), F.col("value.source.table"), databases, tables))


def live_changes(changes: DataFrame) -> DataFrame:
    """Change records without tombstones."""
    return changes.where(F.col("value").isNotNull())


def change_image(op: Column, before: Column, after: Column) -> Column:
    """The row image a change carries: ``after`` for c/r/u, ``before`` for d,
    null for any other operation."""
    return F.when(op.isin(*UPSERT_OPS), after).when(op == F.lit("d"), before)


def flatten(changes: DataFrame, key_field: str = "order_id") -> DataFrame:
    """``(lsn, pk, op, table, db, ts, data)`` per change record; ``ts`` is the
    database's change time ``source.ts_ms``."""
    v = F.col("value")
    return changes.select(
        "lsn",
        F.col("key")[key_field].alias("pk"),
        v["op"].alias("op"),
        v["source"]["table"].alias("table"),
        v["source"]["db"].alias("db"),
        v["source"]["ts_ms"].alias("ts"),
        change_image(v["op"], v["before"], v["after"]).alias("data"),
    )


def expand(df: DataFrame, struct_col: str, prefix: str, flag: str | None = None) -> DataFrame:
    """Replace a struct column by ``<prefix><field>`` columns (all null when
    the struct is null) and an optional ``flag`` column for non-null."""
    fields = df.schema[struct_col].dataType.fieldNames()
    keep = [c for c in df.columns if c != struct_col]
    extra = [F.col(struct_col).isNotNull().alias(flag)] if flag else []
    return df.select(*keep, *extra, *[F.col(struct_col)[f].alias(prefix + f) for f in fields])


def render_time(col: Column, encoding: str, zone: str = DEFAULT_ZONE) -> Column:
    """Text of one temporal value by its encoding, independent of the session zone."""
    if encoding == "days":
        return epoch_day_text(col)
    if encoding in ("ms", "us", "ns"):
        return epoch_text(col, encoding)
    if encoding == "zoned":
        return iso_utc_to_zone_text(col, zone)
    raise ValueError(f"unknown time encoding {encoding!r}")


def normalize_temporals(image: Column, schema: StructType, encodings: dict[str, str],
                        zone: str = DEFAULT_ZONE) -> Column:
    """Rewrite the temporal fields of a row image as text.

    ``encodings`` maps field names to ``days``, ``ms``, ``us``, ``ns`` or
    ``zoned``; other fields are unchanged and a null image stays null.
    """
    out = image
    for name in schema.fieldNames():
        if name in encodings:
            out = out.withField(name, render_time(image[name], encodings[name], zone))
    return F.when(image.isNotNull(), out)


def change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per ``(db, table, op, hour)`` of the change time."""
    v = F.col("value")
    return (
        live_changes(changes)
        .select(
            v["source"]["db"].alias("db"),
            v["source"]["table"].alias("table"),
            v["op"].alias("op"),
            epoch_pattern(v["source"]["ts_ms"], "ms", "yyyyMMddHH").alias("hour"),
            "lsn",
        )
        .groupBy("db", "table", "op", "hour")
        .agg(F.count_distinct("lsn").alias("changes"))
    )


def capture_lag(changes: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per ``(db, table)``: distinct changes, the largest and the median lag
    of capture (``value.ts_ms - source.ts_ms``) and how many changes were
    captured more than ``late_ms`` after they happened.  Replays of one
    change (equal ``lsn``) count once."""
    v = F.col("value")
    per_change = live_changes(changes).select(
        "lsn", v["source"]["db"].alias("db"), v["source"]["table"].alias("table"),
        (v["ts_ms"] - v["source"]["ts_ms"]).alias("lag_ms")).dropDuplicates(["lsn"])
    return per_change.groupBy("db", "table").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.percentile_approx("lag_ms", 0.5, 10000).alias("median_lag_ms"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_ms), True)).alias("late_changes"),
    )


def snapshot_changes(rows: DataFrame, key: str, db_col: str = "db_name", table_col: str = "table_name",
                     databases: str | list[str] = ".*", tables: str | list[str] = ".*") -> DataFrame:
    """Rows of captured tables as snapshot changes ``(key, op='r', db, table,
    after)``, for the matching databases and tables only."""
    image_cols = [c for c in rows.columns if c not in (db_col, table_col)]
    kept = rows.where(table_filter(F.col(db_col), F.col(table_col), databases, tables))
    return kept.select(
        F.col(key).alias(key),
        F.lit("r").alias("op"),
        F.col(db_col).alias("db"),
        F.col(table_col).alias("table"),
        F.struct(*image_cols).alias("after"),
    )


EVENT_COLUMNS = ("_lsn", "_deleted")


def base_events(base: DataFrame, image_type: StructType, key: str = "order_id", db_col: str = "db_name",
                table_col: str = "table_name") -> DataFrame:
    """Rows of a table as events that come before every change (``_lsn`` null)."""
    return base.select(
        key,
        F.lit(None).cast("long").alias("_lsn"),
        F.lit(False).alias("_deleted"),
        db_col,
        table_col,
        F.struct(*[F.col(c).cast(image_type[c].dataType).alias(c) for c in image_type.fieldNames()]).alias("_image"),
    )


def last_events(start: DataFrame, changes: DataFrame, key: str = "order_id", db_col: str = "db_name",
                table_col: str = "table_name") -> DataFrame:
    """The last event of each key: ``(key, _lsn, _deleted, db, table, _image)``.

    ``start`` holds earlier events in the same shape (a table's rows from
    :func:`base_events`, or a compacted result of this function).  Events
    are ordered by ``lsn``: an upsert (c/r/u) sets the after image and its
    location ``source.db``/``source.table``; a delete leaves a tombstone.
    A truncate at ``lsn`` T turns every row located in its table whose last
    event is before T into a tombstone at T.  Rows sharing an ``lsn`` are
    one change.  Tombstones keep later replays of older changes from
    bringing rows back.  The work is two grouped aggregates and a join; the
    truncate side has one row per table.
    """
    v = F.col("value")
    # Copies of a change do no harm to maxima.
    live = live_changes(changes)
    events = live.where(v["op"].isin(*UPSERT_OPS, "d")).select(
        F.col("key")[key].alias(key),
        F.col("lsn").alias("_lsn"),
        (v["op"] == F.lit("d")).alias("_deleted"),
        v["source"]["db"].alias(db_col),
        v["source"]["table"].alias(table_col),
        v["after"].alias("_image"),
    ).where(F.col("_deleted") | F.col("_image").isNotNull())
    order = F.struct(F.col("_lsn").isNotNull(), F.col("_lsn"))
    last = start.select(*events.columns).unionByName(events).groupBy(key).agg(
        F.max_by(F.struct("_lsn", "_deleted", db_col, table_col, "_image"), order).alias("_e")
    ).select(key, "_e.*")
    truncates = live.where(v["op"] == F.lit("t")).groupBy(
        v["source"]["db"].alias(db_col), v["source"]["table"].alias(table_col)
    ).agg(F.max("lsn").alias("_truncated_at"))
    joined = last.join(truncates, [db_col, table_col], "left")
    cut = (~F.col("_deleted") & F.col("_truncated_at").isNotNull()
           & (F.col("_lsn").isNull() | (F.col("_lsn") < F.col("_truncated_at"))))
    return joined.select(
        key,
        F.when(cut, F.col("_truncated_at")).otherwise(F.col("_lsn")).alias("_lsn"),
        (F.col("_deleted") | cut).alias("_deleted"),
        db_col,
        table_col,
        "_image",
    )


def current_rows(events: DataFrame, key: str = "order_id", db_col: str = "db_name",
                 table_col: str = "table_name") -> DataFrame:
    """The live rows of :func:`last_events`, with the table's columns."""
    fields = events.schema["_image"].dataType.fieldNames()
    return events.where(~F.col("_deleted")).select(
        key, db_col, table_col, *[F.col("_image")[c].alias(c) for c in fields if c != key])


def mirror(base: DataFrame, changes: DataFrame, key: str = "order_id", db_col: str = "db_name",
           table_col: str = "table_name") -> DataFrame:
    """The table after applying change records in log order to ``base``
    (see :func:`last_events`)."""
    image_type = changes.schema["value"].dataType["after"].dataType
    start = base_events(base, image_type, key, db_col, table_col)
    return current_rows(last_events(start, changes, key, db_col, table_col), key, db_col, table_col)


def normalize_schema(schema: StructType, encodings: dict[str, str]) -> StructType:
    """The image schema after :func:`normalize_temporals`: temporal fields become text."""
    from pyspark.sql.types import StringType, StructField

    return StructType([
        StructField(f.name, StringType(), True) if f.name in encodings else f for f in schema.fields
    ])


def _unwrap(message: Column) -> Column:
    """The payload of a ``{schema, payload}`` message, or the message itself."""
    has_both = F.try_variant_get(message, "$.schema", "variant").isNotNull() & \
        F.try_variant_get(message, "$.payload", "variant").isNotNull()
    return F.when(has_both, F.try_variant_get(message, "$.payload", "variant")).otherwise(message)


def _time_types(message: Column, image_field: Column) -> Column:
    """``MAP<field, logical type name>`` of one image's temporal fields from a message's schema block."""
    fields = F.try_variant_get(message, "$.schema.fields", "array<variant>")
    image = F.get(F.filter(fields, lambda f: F.try_variant_get(f, "$.field", "string") == image_field), 0)
    cols = F.try_variant_get(image, "$.fields", "array<variant>")
    entries = F.transform(cols, lambda f: F.struct(F.try_variant_get(f, "$.field", "string").alias("k"),
                                                   F.try_variant_get(f, "$.name", "string").alias("v")))
    return F.map_from_entries(F.filter(entries, lambda e: e["k"].isNotNull() & e["v"].isin(*LOGICAL_TIME_TYPES)))


def _render_variant(value: Column, logical: Column, zone: str) -> Column:
    """A temporal variant rendered as text by its logical type; others unchanged."""
    out = value
    for name, enc in LOGICAL_TIME_TYPES.items():
        typed = F.try_variant_get(value, "$", "string" if enc == "zoned" else "bigint")
        out = F.when(logical == F.lit(name), render_time(typed, enc, zone).cast("variant")).otherwise(out)
    return F.when(logical.isNull() | F.is_variant_null(value), value).otherwise(out)


def flatten_schema_messages(messages: DataFrame, key_col: str = "key", value_col: str = "value",
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    """Flatten change messages of many tables, each with its own schema.

    Each value is JSON text, either a bare envelope or ``{schema,
    payload}``; null values (tombstones) are skipped.  The image's temporal
    fields are rendered as text by the logical type names in the schema
    block.  Output: ``pk`` (the key payload as JSON text), ``op``, ``db``,
    ``table``, ``ts`` (``source.ts_ms``) and ``data``, the image as a JSON
    object, or null for operations without one.

    Each step is a projection of its own, so that a message is parsed once
    and not again for every field that is read from it.
    """
    get = F.try_variant_get
    parsed = messages.where(F.col(value_col).isNotNull()).select(
        F.try_parse_json(F.col(key_col).cast("string")).alias("key"),
        F.try_parse_json(F.col(value_col).cast("string")).alias("message"))
    payloads = parsed.select(_unwrap(F.col("key")).alias("key"), "message", _unwrap(F.col("message")).alias("payload"))
    op = F.col("op")
    changes = payloads.select("key", "message", "payload", get("payload", "$.op", "string").alias("op"))
    image = F.when(op.isin(*UPSERT_OPS), get("payload", "$.after", "variant")) \
        .when(op == F.lit("d"), get("payload", "$.before", "variant"))
    images = changes.select(
        "key", "op", get("payload", "$.source", "variant").alias("source"),
        get(image, "$", "map<string,variant>").alias("fields"),
        _time_types(F.col("message"), F.when(op == F.lit("d"), F.lit("before")).otherwise(F.lit("after"))).alias("types"))
    # Spark moves a column that is named once to where it is used, here into the loop over the fields.
    # The types are named twice, so they are found once for each message.
    rendered = F.when(F.size("types") > 0, F.transform_values(
        "fields", lambda k, x: _render_variant(x, F.element_at("types", k), zone))).otherwise(F.col("fields"))
    return images.select(
        F.to_json("key").alias("pk"), "op",
        get("source", "$.db", "string").alias("db"),
        get("source", "$.table", "string").alias("table"),
        get("source", "$.ts_ms", "bigint").alias("ts"),
        F.when(F.col("fields").isNotNull(), F.to_json(rendered)).alias("data"),
    )


def envelope_schema(image_type: StructType) -> StructType:
    """The change envelope for rows of ``image_type``."""
    from pyspark.sql.types import LongType, StringType, StructField

    source = StructType([StructField("db", StringType()), StructField("table", StringType()),
                         StructField("ts_ms", LongType())])
    return StructType([
        StructField("op", StringType()),
        StructField("before", image_type),
        StructField("after", image_type),
        StructField("source", source),
        StructField("ts_ms", LongType()),
    ])


def envelopes_from_json(messages: DataFrame, image_type: StructType, key_type: StructType,
                        key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Typed change records ``(key, value)`` from JSON text messages of one table.

    Each message is a bare envelope or a ``{schema, payload}`` wrapper,
    which is unwrapped.  Null values (tombstones) stay null; other columns
    of ``messages`` are kept.
    """
    def unwrap(col: str, schema: StructType) -> Column:
        wrapped = StructType().add("schema", "string").add("payload", schema)
        w = F.from_json(F.col(col).cast("string"), wrapped)
        bare = F.from_json(F.col(col).cast("string"), schema)
        return F.when(F.col(col).isNull(), F.lit(None).cast(schema)) \
            .when(w["payload"].isNotNull(), w["payload"]).otherwise(bare)

    keep = [c for c in messages.columns if c not in (key_col, value_col)]
    return messages.select(*keep, unwrap(key_col, key_type).alias("key"),
                           unwrap(value_col, envelope_schema(image_type)).alias("value"))
