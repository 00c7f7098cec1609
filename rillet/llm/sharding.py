"""Shards for records by rendezvous hashing.

Every shard draws a number for a record's key, and the record goes to the
shard with the largest draw.  A new shard can only win records for itself, so
adding one moves about 1 in n + 1 records and none between the old shards.
Weights scale a shard's share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.numbering import numbered
from rillet.plans import table

SHARDS = 24


def _draw(key: Column, shard: int, weight: float) -> Column:
    """-weight / ln(u): the largest of these is shard i with odds weight_i."""
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.lit(-float(weight)) / F.log(unit)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key`` among ``len(weights)`` shards.

    A null key is a key like any other.  Equal draws go to the higher shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    # The hash skips null arguments, so a null key gets a text of its own.
    key = F.coalesce(key.cast("string"), F.lit("\0null"))
    draws = [F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (draws[0] if len(draws) == 1 else F.greatest(*draws))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every document.

    ``size`` is the text's UTF-8 bytes plus 8 (8 for null or empty text).
    ``grown_shard`` is the shard after one more, of the mean weight, is added.
    Rows that share a key share a shard, and each has its own slot.  An empty
    table gives no rows; further columns are not read."""
    text = F.coalesce(F.col("text"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"))
    return numbered(placed, "shard", "doc_id", "slot", docs.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write rows that carry a shard to one folder for each shard of the new ``path``."""
    rows.repartition(shard, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy(shard).parquet(path)


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 24 equal shards by their id."""
    return shard_documents(spark.read.parquet(table(data_dir, "documents")), [1.0] * SHARDS)
