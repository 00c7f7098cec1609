"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first.  Near vectors see them in almost the same order.  In each shard of
vectors every pivot has an inverted file: the vectors that rank it among their
first PREFIX pivots, with the place they give it.  A query reads the files of
its own first pivots and adds up the footrule distance, how far each pivot's
places lie apart.  The vectors of least distance are then compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vectors import Rows, Search, best_of_shards, concatenated, largest, one_query_each, usable_vectors
from rillet.plans import table

TOP = 5
QUERY_STEP = 50
PIVOTS = 256
PREFIX = 64
RERANK_SHARE = 0.08
RERANK_LEAST = 150
CLOSE = 0.7
APART = 0.8


def choose_pivots(vectors: DataFrame, count: int = PIVOTS, apart: float = APART) -> dict[int, np.ndarray]:
    """For each vector length, up to ``count`` vectors whose cosines stay under ``apart``.

    They come from the first ``4 * count`` vectors by a hash, so they depend on
    the data alone.  This sample of fixed size is all the index is fitted on."""
    rows = (vectors.select("vector", F.xxhash64("vector").alias("h")).distinct()
            .orderBy("h").limit(4 * count).collect())
    pivots: dict[int, list] = {}
    for row in rows:
        same = pivots.setdefault(len(row["vector"]), [])
        one = _unit(np.array([row["vector"]]))[0]
        if len(same) < count and (not same or np.max(np.array(same) @ one) < apart):
            same.append(one)
    return {n: np.array(p) for n, p in pivots.items()}


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _first_pivots(units: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :prefix]


def _inverted_files(first: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the rows that list it and the places they give it."""
    rows, places = np.divmod(np.argsort(first, axis=None, kind="stable"), first.shape[1])
    ends = np.cumsum(np.bincount(first.ravel(), minlength=pivots))[:-1]
    return list(zip(np.split(rows, ends), np.split(places.astype(np.int32), ends)))


def _first_of_equal(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that ``most`` equal vectors of smaller id precede.
    Such a row can't be among a query's nearest."""
    _, group = np.unique(np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel(),
                         return_inverse=True)
    order = np.argsort(group, kind="stable")
    counts = np.bincount(group)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort(order[place < most])


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int = TOP, pivots: int = PIVOTS, prefix: int = PREFIX,
                      rerank_share: float = RERANK_SHARE, rerank_least: int = RERANK_LEAST,
                      close: float = CLOSE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query``
    holds, its ``k`` nearest other rows by cosine, as far as the index finds them.

    Of each shard, ``rerank_share`` of the vectors, and at least
    ``rerank_least``, are compared exactly; a share of 1 makes the search exact.
    So are all whose nearness is ``close`` to that of an equal vector, as orders
    of pivots can't tell the members of a dense group apart.
    Vectors that are null, empty or zero, or hold null or non-finite components,
    take no part, and only vectors of one length are compared.  Rows with the
    query's id count as the query itself; ties go to the smaller id.  Empty
    tables give no rows; other columns are not read."""
    usable = usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0))
    chosen = choose_pivots(usable, pivots)

    def index(held: Rows) -> Search:
        kept = _first_of_equal(held["vec_id"], held["vector"], k + 1)
        ids, rows = held["vec_id"][kept], _unit(held["vector"][kept])
        # A length too rare for a pivot of its own is compared exactly.
        points = chosen.get(rows.shape[1], rows[:1])
        size = min(prefix, len(points))
        files = _inverted_files(_first_pivots(rows, points, size), len(points))
        count = max(rerank_least, int(np.ceil(rerank_share * len(ids)))) if rows.shape[1] in chosen else len(ids)

        def search(asked: Rows):
            queries, found = _unit(asked["vector"]), []
            for at, first in enumerate(_first_pivots(queries, points, size)):
                # With a pivot's place on a list that lacks it set to the list's end, the
                # distance is the same for all vectors less twice this sum.
                nearness = np.zeros(len(ids), np.int32)
                for place, pivot in enumerate(first):
                    listed, places = files[pivot]
                    nearness[listed] += size - np.maximum(places, place)
                near = np.flatnonzero(ids != asked["query_id"][at])
                if len(near) > count:
                    least = np.partition(nearness[near], -count)[-count]
                    near = near[nearness[near] >= min(least, close * size * (size + 1) / 2)]
                cosines = (rows[near] * queries[at]).sum(axis=1)
                best = largest(cosines, k)
                found.append((at, ids[near][best], cosines[best]))
            return concatenated(found)

        return search

    return best_of_shards(one_query_each(usable.where(is_query)), usable, index, k, "double")


def approximate_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every fiftieth id."""
    vectors = spark.read.parquet(table(data_dir, "embeddings"))
    return approximate_top_k(vectors, F.col("vec_id") % QUERY_STEP == 0)
