"""Queries against vectors in shards: deal the vectors out once, let all queries
stream past each shard, and merge the shards' best lists in a tree."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A shard's vectors take about this much of a task's memory.
SHARD_BYTES = 32 << 20
#: Shards that are not full have at least so many vectors.
SHARD_ROWS = 4096
FAN_IN = 16

#: Columns of some rows, by name; ``vector`` has a line for each row.
Rows = dict[str, np.ndarray]
#: Finds the best of a shard for some queries: (rows of the queries, ids, scores),
#: at most k for each query.
Search = Callable[[Rows], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """``(vec_id, *keep, vector)`` in double precision, ``keep`` as whole numbers.
    Without rows whose id or vector is null, or whose vector is empty or has null
    or non-finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(*[F.col(c).cast("long") for c in ("vec_id", *keep)], F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite))


def _runs(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of rows that agree in the columns ``names``, with these values."""
    keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names])
    cuts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, batch.num_rows]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield tuple(keys[:, first]), batch.slice(first, last - first)


def _columns(rows: pa.RecordBatch, names: Sequence[str]) -> Rows:
    found = {n: rows.column(n).to_numpy(zero_copy_only=False) for n in names if n != "vector"}
    return found | {"vector": rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)}


def best_of_shards(queries: DataFrame, vectors: DataFrame, index: Callable[[Rows], Search], k: int, score: str,
                   key: Sequence[str] = ("query_id",)) -> DataFrame:
    """``(*key, rank, vec_id, score)``: each query's ``k`` best of all vectors.

    ``queries`` have the whole numbers ``key`` and a ``vector``, ``vectors`` have
    ``vec_id`` and ``vector``; both may have further whole numbers.  Every query
    meets every vector of its own length exactly once.  Each vector goes to one
    shard, and ``index`` sees a shard's vectors, by id, once.  The queries then
    come in batches, so a task's memory depends on neither table's size.
    ``score`` is the type of the scores."""
    rows, numbers = vectors.agg(F.count("*"), F.sum(F.size("vector"))).first()
    shards = max(1, -(-8 * (numbers or 0) // SHARD_BYTES),
                 min(vectors.sparkSession.sparkContext.defaultParallelism, rows // SHARD_ROWS))
    held = vectors.withColumns({"_asks": F.lit(False), "_shard": F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")})
    asked = queries.withColumns({"_asks": F.lit(True), "_shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    place = ["_shard", "_length", "_asks"]
    of_vectors, of_queries = vectors.columns, queries.columns
    met = (held.unionByName(asked, allowMissingColumns=True).withColumn("_length", F.size("vector"))
           .repartitionById(shards, "_shard").sortWithinPartitions(*place, "vec_id", *key))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, search = None, [], None
        for batch in batches:
            for (shard, length, asks), part in _runs(batch, place):
                if at != (shard, length):
                    at, waiting, search = (shard, length), [], None
                if not asks:
                    waiting.append(_columns(part, of_vectors))
                elif waiting or search:
                    if waiting:
                        search = index({n: np.concatenate([w[n] for w in waiting]) for n in of_vectors})
                        waiting = []
                    some = _columns(part, of_queries)
                    found, ids, scores = search(some)
                    yield pa.record_batch([*[some[n][found] for n in key], np.full(len(found), shard, np.int32), ids, scores],
                                          names=[*key, "shard", "vec_id", "score"])

    lists = met.mapInArrow(best, ", ".join(f"{n} long" for n in key) + f", shard int, vec_id long, score {score}")
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        order = Window.partitionBy(*key, "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select(*key, "rank", "vec_id", "score")


def one_query_each(vectors: DataFrame) -> DataFrame:
    """``(query_id, vector)``: of rows that share an id, the first vector in array order."""
    return vectors.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))


def exact_products(a: np.ndarray, b: np.ndarray, largest_b: float | None = None) -> np.ndarray:
    """Products of rows of whole numbers; in doubles as long as those hold them.  Beyond 64 bits they wrap.

    ``largest_b`` is a bound of the numbers in ``b``, if it is known."""
    if a.shape[1] * np.abs(a).max(initial=0) * (np.abs(b).max(initial=0) if largest_b is None else largest_b) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties in order."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.argsort(-scores[near], kind="stable")][:k]


def concatenated(found: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, ids, scores) of single queries as three arrays."""
    rows = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(int)
    return rows, np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
