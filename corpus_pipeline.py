"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``run(spark, data_dir)`` applies STAGES to ``<data_dir>/documents.parquet``.
Each stage takes the documents that the one before kept, and all but the last
return documents with the same columns.  Results between stages are written to
the session's shared work folder, so a lost executor costs no more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import mixing, packing, quality, shingle_join, tokens, toxicity
from rillet.plans import table
from rillet.session import work_dir


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, "labels"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs, _labels(spark, data_dir))


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without significant toxic passages."""
    return toxicity.keep_clean(docs, _labels(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokens.read_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_clean),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline over all ``documents``."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(table(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
