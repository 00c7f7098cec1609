"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled ids, the first by a hash.

    Ids that are held out, or have no label, are left out."""
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id", F.lit(label)), "label").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
