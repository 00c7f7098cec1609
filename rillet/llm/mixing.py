"""Mix sources to target weights by choosing how often each document is used.

Every source gets a target number of words.  A document's expected copies are
its source's target over the source's words; the whole part is certain, and the
rest is rounded by dependent (pivotal) rounding.  Two documents with fractional
copies meet, and words move from one to the other, in a random direction whose
odds keep both expectations, until one of them is at no or one further copy.
The other meets the next.  So the words that a source gives stay at its target.

Blocks of a source are settled side by side.  Each leaves at most one
fractional document, and those meet in the next level of a reduction tree,
until a source has one left, which a draw of its own odds decides.  A source's
words therefore miss its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans import table
from rillet.session import work_dir

BLOCK_ROWS = 4096
FAN_IN = 512
WORD = r"[^\x20\x09-\x0D]+"

#: Ids are 0 where ``no_id`` holds: pandas would turn a column with nulls to floats.
_KEY = ["source_key", "no_id", "doc_id", "text_hash"]
_UNIT = [*_KEY, "rows", "size"]
_SETTLED = ("source_key string, no_id boolean, doc_id long, text_hash long, rows long, size long, block long, "
            "words double, open boolean")


def _source_key() -> Column:
    return F.when(F.col("source").isNull(), "2").otherwise(F.concat(F.lit("1"), F.col("source")))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words of each row of ``(source_key, source_size)``.

    Weights repeat in the order of the keys.  The sources share ``share`` times
    all words by weight, but none gets more than ``most`` times its own; what a
    full source leaves is shared out again.  In the order in which sources fill
    up, the words for each unit of weight follow from those already full."""
    by_key = Window.orderBy("source_key")
    filled = Window.orderBy("full_at", "source_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_key) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    levels = (
        sources.withColumn("weight", weight)
        .withColumn("ceiling", most * F.col("source_size"))
        .withColumn("full_at", F.col("ceiling") / F.col("weight"))
        .withColumn("goal", share * F.sum("source_size").over(everything))
        .withColumn("given", F.coalesce(
            F.sum("ceiling").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("goal") - F.col("given")) / F.col("open_weight"))
        .withColumn("reached", F.min(F.when(F.col("full_at") >= F.col("level"),
                                            F.struct("full_at", "source_key", "level"))).over(everything)["level"]))
    return levels.select("source_key", "source_size", F.when(
        F.col("reached").isNull(), F.col("ceiling")).otherwise(
        F.least("ceiling", F.col("weight") * F.col("reached"))).alias("target"))


def _settle(units: pd.DataFrame, seed: int, level: int, last: bool) -> pd.DataFrame:
    """Round all fractional documents of one block but for at most one; with
    ``last``, that one too."""
    units = units.sort_values(["no_id", "doc_id", "text_hash"], ignore_index=True)
    block = int(units["block"].iloc[0])
    key = units["source_key"].iloc[0].encode()
    draws = np.random.default_rng([seed, level, block, *key]).random(len(units) + 1)
    size = (units["size"] * units["rows"]).to_numpy(float)
    words = units["words"].to_numpy(float).copy()
    held = -1
    for i in range(len(words)):
        if not 0 < words[i] < size[i]:
            continue
        if held < 0:
            held = i
            continue
        there = min(words[held], size[i] - words[i])
        back = min(words[i], size[held] - words[held])
        if draws[i] * (there + back) < back:
            words[held], words[i] = words[held] - there, words[i] + there
        else:
            words[held], words[i] = words[held] + back, words[i] - back
        # What a sum of fractions leaves next to a whole copy is one.
        for k in (held, i):
            if min(words[k], size[k] - words[k]) < 1e-9 * size[k]:
                words[k] = 0.0 if words[k] < size[k] / 2 else size[k]
        if not 0 < words[held] < size[held]:
            held = i if 0 < words[i] < size[i] else -1
    if last and held >= 0:
        words[held] = size[held] if draws[-1] * size[held] < words[held] else 0.0
        held = -1
    return units.assign(words=words, open=units.index == held)


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """``(doc_id, text_hash, size, source_size, target, copies, taken, source_key)`` for each row of ``docs``.

    ``size`` counts the words of the text (0 for null or empty), ``copies`` is
    how often the mix uses the document and ``taken`` the words that gives.
    Null sources form one source, after all others.  Rows that agree in id,
    source and text get the same number of copies.  Results depend on the
    documents and ``seed`` only.  An empty table gives no rows."""
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    doc_id = F.col("doc_id").cast("long")
    (docs.select(_source_key().alias("source_key"), doc_id.isNull().alias("no_id"),
                 F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
         .groupBy(*_KEY, "size").agg(F.count("*").alias("rows"))
         .write.parquet(f"{path}/units"))
    units = spark.read.parquet(f"{path}/units")
    totals = units.groupBy("source_key").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                             F.count("*").alias("units"))
    source_targets(totals, weights, share, most).join(totals.select("source_key", "units"), "source_key") \
        .write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")

    expected = F.col("target") / F.col("source_size")
    blocks = F.ceil(F.col("units") / BLOCK_ROWS)
    open_units = (units.where("size > 0").join(targets, "source_key")
                  .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), blocks))
                  .withColumn("words", (expected - F.floor(expected)) * F.col("size") * F.col("rows"))
                  .select(*_UNIT, "block", "words", F.lit(True).alias("open")))
    most_blocks = targets.agg(F.max(blocks)).first()[0] or 1

    def settler(level: int, last: bool):
        return lambda block: _settle(block, seed, level, last)

    level = 0
    while True:
        last = most_blocks <= 1
        (open_units.groupBy("source_key", "block")
         .applyInPandas(settler(level, last), _SETTLED)
         .write.parquet(f"{path}/settled/level={level}"))
        if last:
            break
        most_blocks = -(-most_blocks // FAN_IN)
        open_units = (spark.read.parquet(f"{path}/settled/level={level}").where("open")
                      .withColumn("block", F.floor(F.col("block") / FAN_IN)))
        level += 1

    settled = spark.read.parquet(f"{path}/settled").where("not open") \
        .select(*_KEY, (F.col("words") > 0).cast("long").alias("further"))
    copies = F.when(F.col("size") > 0, F.floor(expected) + F.coalesce("further", F.lit(0))).otherwise(F.lit(1))
    return (units.join(targets, "source_key").join(settled, _KEY, "left")
            .withColumn("copies", copies.cast("long"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "text_hash", "size", "source_size",
                    "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "source_key"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each row as often as it is used.  Documents
    without words are kept once.  Columns are those of ``docs``."""
    plan = mix(docs, **options).where("copies > 0").select("doc_id", "text_hash", "source_key", "copies").distinct()
    # The row itself is one column, so that its names can't clash with these.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"), _source_key().alias("source"))
    joined = rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
                       & (F.col("source") == F.col("source_key")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed by source weights 3, 1, 2, to 1.5 times their words."""
    return mix(spark.read.parquet(table(data_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
