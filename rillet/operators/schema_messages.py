"""Change messages that carry their own schema, as rows.

A message's ``key`` and ``value`` are JSON text ``{"schema": ..., "payload": ...}``.
The value's payload is the change, with the row's image before and after it, and
its schema declares the columns of both.  Tombstones have no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spark types of the declared types; any other is kept as text.
COLUMN_TYPES = {"int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "float": "float",
                "double": "double", "boolean": "boolean", "string": "string"}

_DECLARED = "array<struct<field string, type string, name string, optional boolean>>"


def _declared(message: Column, image: str | None) -> Column:
    """The columns that a message's schema declares, for one image or, without one, itself."""
    fields = F.try_variant_get(message, "$.schema.fields", "array<variant>")
    if image:
        own = F.get(F.filter(fields, lambda f: F.try_variant_get(f, "$.field", "string") == image), 0)
        fields = F.try_variant_get(own, "$.fields", "array<variant>")
    part = lambda f, name, kind="string": F.try_variant_get(f, f"$.{name}", kind).alias(name)
    return F.transform(fields, lambda f: F.struct(part(f, "field"), part(f, "type"), part(f, "name"),
                                                  part(f, "optional", "boolean")))


def read_messages(messages: DataFrame) -> DataFrame:
    """``(lsn, key, value, broken, op, db, table, pk, data, columns, key_columns)``
    of the messages that aren't tombstones.

    ``pk`` and ``data`` are the key's payload and the after image as JSON text with
    the fields in order of their names, so equal keys have equal text.  A message
    is ``broken`` unless its value is a JSON object whose payload has ``op`` and
    ``source`` with ``db`` and ``table``, and its key has a payload; a truncate needs no key."""
    # The parser stops at the end of the first value, so what follows is looked at here.
    whole = F.trim("value").startswith("{") & F.trim("value").endswith("}")
    parsed = messages.where("value is not null").select(
        "lsn", "key", "value", F.when(whole, F.try_parse_json("value")).alias("_value"), F.try_parse_json("key").alias("_key"))
    get = lambda what, path, kind: F.try_variant_get(what, path, kind)
    text = lambda v: F.when(~F.is_variant_null(v), F.to_json(v))
    rows = parsed.where(~F.coalesce(F.is_variant_null(get(F.col("_value"), "$.payload", "variant")), F.lit(False))).select(
        "lsn", "key", "value",
        get(F.col("_value"), "$.payload.op", "string").alias("op"),
        get(F.col("_value"), "$.payload.source.db", "string").alias("db"),
        get(F.col("_value"), "$.payload.source.table", "string").alias("table"),
        text(get(F.col("_key"), "$.payload", "variant")).alias("pk"),
        text(get(F.col("_value"), "$.payload.after", "variant")).alias("data"),
        _declared(F.col("_value"), "after").alias("columns"), _declared(F.col("_key"), None).alias("key_columns"))
    whole = F.col("op").isNotNull() & F.col("db").isNotNull() & F.col("table").isNotNull() & (F.col("pk").isNotNull() | (F.col("op") == "t"))
    return rows.withColumn("broken", ~whole)


def schema_history(messages: DataFrame) -> DataFrame:
    """How each table's columns were declared along the log: one row for each distinct
    declaration ``(db, table, field, type, logical_type, optional)``, with the first and last
    ``lsn`` and the number of messages that have it, and whether a key has the column."""
    read = read_messages(messages).where("op is not null or db is not null").groupBy("lsn").agg(
        F.first(F.struct("db", "table", "columns", F.transform("key_columns", lambda c: c["field"]).alias("keys"))).alias("m"))
    columns = read.select("lsn", "m.db", "m.table", "m.keys", F.explode("m.columns").alias("c"))
    return columns.groupBy("db", "table", F.col("c.field").alias("field"), F.col("c.type").alias("type"),
                           F.col("c.name").alias("logical_type"), F.col("c.optional").alias("optional")).agg(
        F.coalesce(F.bool_or(F.array_contains("keys", F.col("c.field"))), F.lit(False)).alias("in_key"),
        F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn"), F.count(F.lit(1)).alias("messages"))
