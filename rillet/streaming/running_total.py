"""Per-occurrence running totals on a stream, with totals that never expire.

Each token occurrence gets the token's new total.  Inside one micro-batch the
occurrences are numbered in ranges, so a frequent token spreads over many tasks,
and the token's total from earlier micro-batches is added.

Totals are kept in buckets by a hash of the token.  A micro-batch reads and writes
only the buckets that its tokens are in, as ``batch=<id>/bucket=<n>``, and notes which
micro-batch wrote each bucket last.  A replayed one starts from the note before it
and replaces what it wrote.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregate import running_count
from rillet.session import delete_own, read_lines, write_marker
from rillet.sinks.changelog import batch_writer

#: Lines whose occurrences of a token are numbered in one task.
SPAN = 10_000
BUCKETS = 32


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")


def running_totals_writer(path: str, totals_path: str, span: int = SPAN, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``(seq, pos, word, total)`` for a
    micro-batch of ``(seq, pos, token)`` to ``<path>/batch=<id>``.

    ``buckets`` must stay the same for a ``totals_path``."""
    write_rows = batch_writer(path)
    total = "word string, total long"
    written: set[str] = set()

    def last_written(spark: SparkSession, batch_id: int) -> dict[str, int]:
        """The micro-batch that wrote each bucket last, up to ``batch_id``."""
        return json.loads("".join(read_lines(spark, f"{totals_path}/last_written/{batch_id}")) or "{}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tokens = batch.select("seq", "pos", F.col("token").alias("word"))
        touched = [str(b) for b, in tokens.select(_bucket(buckets)).distinct().collect()]
        before = last_written(spark, batch_id - 1)
        known = [f"{totals_path}/batch={before[b]}/bucket={b}" for b in touched if b in before]
        earlier = spark.read.schema(total).parquet(*known) if known else spark.createDataFrame([], total)
        rows = running_count(tokens, "word", ["seq", "pos"], span)
        if known:
            rows = (rows.join(earlier.withColumnRenamed("total", "_earlier"), "word", "left")
                    .withColumn("total", F.col("total") + F.coalesce("_earlier", F.lit(0))))
        write_rows(rows.select("seq", "pos", "word", "total"), batch_id)

        (spark.read.schema(total).parquet(f"{path}/batch={batch_id}").union(earlier)
         .groupBy("word").agg(F.max("total").alias("total")).withColumn("bucket", _bucket(buckets))
         .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{totals_path}/batch={batch_id}"))
        write_marker(spark, f"{totals_path}/last_written/{batch_id}", json.dumps(before | dict.fromkeys(touched, batch_id)))
        written.update(f"{totals_path}/batch={batch_id}/bucket={b}" for b in touched)
        # This micro-batch may be replayed, so the totals that it started from stay.
        for b, older in last_written(spark, batch_id - 2).items():
            folder = f"{totals_path}/batch={older}/bucket={b}"
            if before.get(b) != older and folder in written:
                delete_own(spark, folder)
                written.remove(folder)

    return write
