"""Reproducible course-order generator, as a batch table or an endless stream.

Every field of order ``id`` is a seeded draw ``h(f)`` of ``(seed, f, id)``
(see :mod:`rillet.functions.seeded`):

* category: the distinct ``category_id`` values ascending, at index
  ``h('category') mod count``;
* course name and price: that category's catalog rows by ``course_id``, at
  ``h('name') mod count``;
* address: the ranges by ``range_id`` at ``h('ip_range') mod count`` (each
  range equally likely, whatever its size), then ``low + h('ip') mod
  (high - low)``;
* system: :data:`OS_NAMES` at ``h('os') mod 4``; status ``h('status') mod 3``.

The catalog and the ranges are dimension tables.  They are broadcast after
their row count is checked against ``broadcast_limit``; above it the
lookups become ordinary shuffled joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.seeded import dotted_quad, seeded_draw

# Operating systems of generated orders, drawn uniformly.
OS_NAMES = ["Mac Os", "Android", "Harmony OS", "IOS"]

COURSE_DESCRIPTION = "test"

BROADCAST_LIMIT = 1_000_000


def _sized(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def _dimensions(catalog: DataFrame, ranges: DataFrame, limit: int):
    per_cat = catalog.groupBy("category_id").agg(F.count(F.lit(1)).alias("_courses"))
    cats = per_cat.withColumn("_cat_idx", F.row_number().over(Window.orderBy("category_id")) - 1)
    n_cats = cats.count()
    by_course = Window.partitionBy("category_id").orderBy("course_id")
    courses = catalog.select("category_id", (F.row_number().over(by_course) - 1).alias("_name_idx"),
                             "name", "money")
    rng = ranges.select((F.row_number().over(Window.orderBy("range_id")) - 1).alias("_range_idx"),
                        "low", "high")
    n_ranges = rng.count()
    n_courses = catalog.count()
    return (_sized(cats, n_cats, limit), n_cats, _sized(courses, n_courses, limit),
            _sized(rng, n_ranges, limit), n_ranges)


def assign_addresses(df: DataFrame, ranges: DataFrame, id_col: str, seed: int = 42,
                     out_col: str = "ip", broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Add a dotted IPv4 address drawn for each row's ``id_col``."""
    rng = ranges.select((F.row_number().over(Window.orderBy("range_id")) - 1).alias("_range_idx"),
                        "low", "high")
    n_ranges = rng.count()
    rng = _sized(rng, n_ranges, broadcast_limit)
    pick = F.pmod(seeded_draw(seed, "ip_range", F.col(id_col)), F.lit(n_ranges))
    addr = F.col("low") + F.pmod(seeded_draw(seed, "ip", F.col(id_col)), F.col("high") - F.col("low"))
    return (df.withColumn("_range_idx", pick).join(rng, "_range_idx")
            .withColumn(out_col, dotted_quad(addr)).drop("_range_idx", "low", "high"))


def courses_for_ids(ids: DataFrame, catalog: DataFrame, ranges: DataFrame, seed: int, ts: Column,
                    broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Course orders for the ``id`` column of ``ids`` (batch or stream)."""
    cats, n_cats, courses, rng, n_ranges = _dimensions(catalog, ranges, broadcast_limit)
    i = F.col("id")
    rows = ids.select(
        i.cast("long").alias("id"),
        ts.cast("long").alias("ts"),
        F.pmod(seeded_draw(seed, "category", i), F.lit(n_cats)).alias("_cat_idx"),
        seeded_draw(seed, "name", i).alias("_h_name"),
        F.pmod(seeded_draw(seed, "ip_range", i), F.lit(n_ranges)).alias("_range_idx"),
        seeded_draw(seed, "ip", i).alias("_h_ip"),
        F.element_at(F.array(*[F.lit(o) for o in OS_NAMES]),
                     (F.pmod(seeded_draw(seed, "os", i), F.lit(len(OS_NAMES))) + 1).cast("int")).alias("os"),
        F.pmod(seeded_draw(seed, "status", i), F.lit(3)).cast("int").alias("status"),
    )
    rows = rows.join(cats, "_cat_idx").withColumn("_name_idx", F.pmod(F.col("_h_name"), F.col("_courses")))
    rows = rows.join(courses, ["category_id", "_name_idx"]).join(rng, "_range_idx")
    addr = F.col("low") + F.pmod(F.col("_h_ip"), F.col("high") - F.col("low"))
    return rows.select(
        F.col("category_id").cast("int").alias("categoryId"),
        F.lit(COURSE_DESCRIPTION).alias("description"),
        F.col("id").cast("int").alias("id"),
        dotted_quad(addr).alias("ip"),
        "name",
        F.col("money").cast("double").alias("money"),
        "os",
        "status",
        "ts",
    )


def generate_courses(spark: SparkSession, n: int, catalog: DataFrame, ranges: DataFrame, seed: int = 42,
                     start_ms: int = 1772323200000, step_ms: int = 1000,
                     num_partitions: int | None = None) -> DataFrame:
    """Orders ``1..n`` with ``ts = start_ms + id * step_ms``."""
    ids = spark.range(1, n + 1, numPartitions=num_partitions)
    return courses_for_ids(ids, catalog, ranges, seed, F.lit(start_ms) + F.col("id") * F.lit(step_ms))


def course_stream(spark: SparkSession, catalog: DataFrame, ranges: DataFrame, seed: int = 42,
                  interval_ms: int = 0, rows_per_batch: int = 10_000) -> DataFrame:
    """Endless orders ``1, 2, 3, ...`` with ``ts`` the emit time in epoch ms.

    Ids come from the ``rate-micro-batch`` source, whose position is kept
    in the checkpoint, so a restart continues without gaps or repeats.
    With ``interval_ms > 0`` each micro-batch holds one order; start the
    query with ``trigger(processingTime=f"{interval_ms} milliseconds")`` to
    pace it (see :func:`paced_trigger`).  With 0 each micro-batch holds
    ``rows_per_batch`` orders and batches follow each other immediately.
    """
    per_batch = 1 if interval_ms > 0 else rows_per_batch
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", str(per_batch)).load())
    ids = ticks.select((F.col("value") + 1).alias("id"))
    return courses_for_ids(ids, catalog, ranges, seed, F.unix_millis(F.current_timestamp()))


def paced_trigger(interval_ms: int) -> dict:
    """Trigger arguments for :func:`course_stream`'s pacing."""
    return {"processingTime": f"{interval_ms} milliseconds"} if interval_ms > 0 else {"processingTime": "0 seconds"}
