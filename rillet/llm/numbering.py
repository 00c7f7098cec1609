"""Gapless numbers in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RUN = 50_000


def numbered(rows: DataFrame, group: str, order: str, name: str, total: int) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps in each ``group``.

    A group is cut into runs by a hash of the row, in step with the ``total``
    number of rows.  Each run is numbered on its own, by ``order``, and the
    sizes of the runs before it say where it starts.  So no task sees a whole
    group, and the numbers depend on the rows alone."""
    runs = total // ROWS_PER_RUN + 1
    cut = rows.withColumn("_run", F.pmod(F.xxhash64(F.lit("run"), *rows.columns), F.lit(runs)))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "_run").count()
              .select(group, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    # Rows that tie in all columns are alike, so a repeated task gives the same numbers.
    place = F.row_number().over(Window.partitionBy(group, "_run").orderBy(order, F.xxhash64(*rows.columns)))
    return (cut.withColumn("_place", place).join(starts, [group, "_run"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_run", "_start", "_place"))
