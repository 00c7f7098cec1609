"""Every version that the rows of keyed tables have had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.cdc import UPSERT_OPS
from rillet.functions.temporal import floor_div

#: Part of the log whose changes of one key are put in order by one task.
SPAN = 10_000_000


def versions(changes: DataFrame, key: str, span: int = SPAN) -> DataFrame:
    """``(key, version, from_lsn, to_lsn, db, table, image)`` from changes ``(lsn, op,
    db, table, key, image)``.

    An upsert starts a version, and the key's next upsert or delete ends it, or a
    truncate of the ``db`` and ``table`` that it is in, if that comes first.
    Versions count from 1 and go on after a delete.  A null ``lsn`` is before all
    others; rows that share one are copies.

    The changes of a key are put in order in parts of ``span``, and one small row for
    each part links them, so a key with many changes spreads over many tasks."""
    keyed = changes.where(F.col("op").isin(*UPSERT_OPS, "d")).dropDuplicates([key, "lsn"]).withColumns({
        "_at": F.coalesce("lsn", F.lit(-1 << 62)), "_starts": F.col("op") != "d"})
    keyed = keyed.withColumn("_part", floor_div(F.col("_at"), span))
    parts = Window.partitionBy(key).orderBy("_part")
    links = keyed.groupBy(key, "_part").agg(F.count_if("_starts").alias("_n"), F.min("_at").alias("_first")).select(
        key, "_part", F.lead("_first").over(parts).alias("_next_part"),
        F.coalesce(F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_part").orderBy("_at")
    ordered = keyed.withColumns({
        "_next": F.lead("_at").over(inside),
        "_number": F.count_if("_starts").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))})

    # A row for each table that was ever truncated.
    cleared = changes.where("op = 't'").groupBy(F.col("db").alias("_db"), F.col("table").alias("_table")) \
        .agg(F.collect_set("lsn").alias("_cleared"))
    here = F.col("db").eqNullSafe(F.col("_db")) & F.col("table").eqNullSafe(F.col("_table"))
    emptied = F.array_min(F.filter("_cleared", lambda at: at > F.col("_at")))
    return (ordered.where("_starts").join(links, [key, "_part"]).join(cleared, here, "left")
            .select(key, (F.col("_before") + F.col("_number")).cast("int").alias("version"), F.col("lsn").alias("from_lsn"),
                    F.least(F.coalesce("_next", "_next_part"), emptied).alias("to_lsn"), "db", "table", "image"))
