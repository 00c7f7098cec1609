"""Exact nearest vectors by integer inner product.

Components become whole numbers, so scores are exact and ties are real.  Batches
of queries meet shards of vectors in matrix products; each shard keeps a
query's best, and the lists are merged in a tree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vectors import Rows, Search, best_of_shards, concatenated, exact_products, largest, one_query_each, usable_vectors
from rillet.plans import table

SCALE = 1024
TOP = 10
QUERY_STEP = 100
#: Queries of one matrix product.
TILE = 256


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query``
    holds, the ``k`` other rows with the largest inner product of
    ``floor(scale * x)``; all of them if there are fewer; ties to the smaller id.

    Vectors that are null or empty, or hold null or non-finite components, take
    no part, and only vectors of one length are compared.  Rows with the
    query's id count as the query itself.  Products beyond 64 bits wrap.  Empty
    tables give no rows; other columns are not read."""
    usable = usable_vectors(vectors)

    def index(held: Rows) -> Search:
        ids, rows = held["vec_id"], np.floor(held["vector"] * scale)
        most = np.abs(rows).max()

        def search(asked: Rows):
            found = []
            for first in range(0, len(asked["query_id"]), TILE):
                tile = slice(first, first + TILE)
                scores = exact_products(np.floor(asked["vector"][tile] * scale), rows, most)
                for at, query_id in enumerate(asked["query_id"][tile]):
                    others = ids != query_id
                    best = largest(scores[at][others], k)
                    found.append((first + at, ids[others][best], scores[at][others][best]))
            return concatenated(found)

        return search

    return best_of_shards(one_query_each(usable.where(is_query)), usable, index, k, "long")


def exact_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all ``embeddings`` for every hundredth id."""
    vectors = spark.read.parquet(table(data_dir, "embeddings"))
    return exact_top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
