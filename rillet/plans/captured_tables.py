"""A copy of every captured table, whatever its columns and keys.

Messages say which table they belong to and how its columns are declared, so
nothing about the tables is set up beforehand.  Each micro-batch adds its changes
to a folder for each table::

    tables/db=<db>/table=<table>/columns=<id>/batch=<id>

The files hold ``lsn``, ``op``, ``pk`` and ``data`` (key and row as JSON text), and
``row``, the same row with a typed field for each declared column.  When a table's
columns change, its changes go on in a new ``columns=<id>`` folder.  Readers take
each key's last change by ``lsn``, so replays and late changes do no harm.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.cdc import DEFAULT_ZONE, flatten_schema_messages
from rillet.operators.keyed_changes import current_rows
from rillet.operators.schema_messages import COLUMN_TYPES, read_messages, schema_history
from rillet.plans import table
from rillet.session import list_dirs, read_lines, work_dir, write_marker
from rillet.sinks.changelog import all_rows, batch_writer
from rillet.sources.files import read_table, stream_table

_KEYS = ["db", "table", "pk"]
_CHANGE = "lsn long, op string, pk string, data string, db string, table string, columns string, batch long"


def _table_path(path: str, db: str, name: str) -> str:
    """A table's folder, named as Spark writes and reads partitions."""
    escaped = lambda text: re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", text)
    return f"{path}/tables/db={escaped(db)}/table={escaped(name)}"


def _row_type(declared: str) -> str:
    columns = [(c["field"].replace("`", "``"), COLUMN_TYPES.get(c.get("type"), "string")) for c in json.loads(declared)]
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def tables_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a micro-batch of messages to the tables'
    folders, and broken messages to ``<path>/rejected``.  A replayed micro-batch
    replaces its own folders.  The last step records that it is whole."""
    reject = batch_writer(f"{path}/rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        declared = F.coalesce(F.to_json("columns"), F.lit("[]"))
        messages = read_messages(batch).withColumn("columns", declared).persist()
        try:
            reject(messages.where("broken").select("lsn", "key", "value"), batch_id)
            changes = messages.where("not broken")
            # A row for each table, and one more whenever its columns have changed.
            for db, name, columns in changes.select("db", "table", "columns").distinct().collect():
                own = changes.where((F.col("db") == db) & (F.col("table") == name) & (F.col("columns") == columns))
                row = _row_type(columns)
                version = hashlib.md5(row.encode()).hexdigest()[:12]
                typed = [F.from_json("data", row).alias("row")] if row else []
                own.select("lsn", "op", "pk", "data", *typed).write.mode("overwrite").parquet(
                    f"{_table_path(path, db, name)}/columns={version}/batch={batch_id}")
            write_marker(batch.sparkSession, f"{path}/whole_through", str(batch_id))
        finally:
            messages.unpersist()

    return write


def start_tables_mirror(spark: SparkSession, messages: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Follow a stream of messages ``(lsn, key, value)``, from a topic or a table."""
    writer = messages.writeStream.foreachBatch(tables_writer(output_path)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _whole_through(spark: SparkSession, path: str) -> int:
    return int((read_lines(spark, f"{path}/whole_through") or ["-1"])[0])


def read_tables_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of all tables, ``(lsn, db, table, pk, data)``."""
    changes = spark.createDataFrame([], _CHANGE)
    if list_dirs(spark, f"{path}/tables"):
        changes = spark.read.schema(_CHANGE).parquet(f"{path}/tables")
    changes = changes.where(F.col("batch") <= _whole_through(spark, path)).drop("columns", "batch")
    return current_rows(changes, _KEYS).select("lsn", *_KEYS, "data")


def read_captured_table(spark: SparkSession, path: str, db: str, name: str) -> DataFrame:
    """The current rows of one table with its typed columns.

    It has every column that was ever declared; rows from a time without it have
    null there.  A column that was declared with different types is text."""
    folder = _table_path(path, db, name)
    parts = [part for version in list_dirs(spark, folder) for part in [spark.read.parquet(f"{folder}/{version}")]
             if "row" in part.columns]
    types: dict[str, str] = {}
    for field in [f for part in parts for f in part.schema["row"].dataType.fields]:
        kind = field.dataType.simpleString()
        types[field.name] = kind if types.get(field.name, kind) == kind else "string"
    changes = None
    for part in parts:
        has = part.schema["row"].dataType.fieldNames()
        row = F.struct(*[(F.col("row")[c] if c in has else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()])
        part = part.where(F.col("batch") <= _whole_through(spark, path)).select(
            "lsn", "op", "pk", row.alias("row"), F.lit(db).alias("db"), F.lit(name).alias("table"))
        changes = part if changes is None else changes.union(part)
    if changes is None:
        raise FileNotFoundError(f"no rows of {db}.{name} under {path}")
    return current_rows(changes, _KEYS).select("row.*")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The broken messages, ``(lsn, key, value)``."""
    return all_rows(spark, f"{path}/rejected")


def tables_mirror_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow all ``change_messages`` and read the tables' current rows."""
    base = work_dir(spark, "tables_mirror")
    start_tables_mirror(spark, stream_table(spark, table(data_dir, "change_messages")), f"{base}/out",
                        f"{base}/checkpoint").awaitTermination()
    return read_tables_mirror(spark, f"{base}/out")


def mixed_tables_flatten_query(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The changes of all tables as one stream of ``(pk, op, db, table, ts, data)``, with dates
    and times as text.  Tombstones and broken messages are left out."""
    return flatten_schema_messages(read_table(spark, table(data_dir, "change_messages")), zone=zone).where("op is not null")


def schema_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the columns of all captured tables were declared along the log."""
    return schema_history(read_table(spark, table(data_dir, "change_messages")))
