"""Hard negatives for contrastive training: vectors of another label that are
nearly as close to an anchor as one of its own label.

Vectors get one-bit codes.  Each is turned by a few fixed random rotations, and
the signs of what comes out are its code.  Turned back and added up, the signs
are a code vector; how well the vector is aligned with it, and how long the rest
is, is stored with the code.  A query's inner product with a code vector is
estimated by counting bits.  What the rest can add to it is at most its length
times that of the query's own rest (Cauchy-Schwarz), so each estimate comes with
an interval that the true product can't leave.  Only vectors whose interval
reaches what is looked for are multiplied in whole numbers.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.vectors import Rows, Search, best_of_shards, concatenated, exact_products, usable_vectors
from rillet.session import work_dir

SCALE = 256
TOP = 5
#: A negative's score is at least so many hundredths of the positive's.
CLOSE_PERCENT = 80
#: Bits of a code for each component.
ROTATIONS = 8
#: Bits of each turned component of a query.
QUERY_BITS = 8


@functools.lru_cache(maxsize=8)
def _rotations(length: int) -> np.ndarray:
    """ROTATIONS random orthonormal bases, side by side; the same everywhere."""
    random = np.random.default_rng(length)
    return np.hstack([np.linalg.qr(random.normal(size=(length, length)))[0] for _ in range(ROTATIONS)])


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Codes(NamedTuple):
    """One-bit codes of some vectors; ``words`` has a line for each 64 bits.

    ``scale`` times the code vector, whose squared length is ``norm``, is the part
    of a vector that lies along it; ``rest`` is the length of the other part."""
    words: np.ndarray
    ones: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    rest: np.ndarray


def encode(rows: np.ndarray) -> Codes:
    bases = _rotations(rows.shape[1])
    bits = rows @ bases > 0
    code = (2.0 * bits - 1) @ bases.T
    norm = np.maximum((code * code).sum(axis=1), np.finfo(float).tiny)
    scale = (rows * code).sum(axis=1) / norm
    rest = rows - scale[:, None] * code
    return Codes(np.ascontiguousarray(_packed(bits).T), bits.sum(axis=1), scale, norm, np.sqrt((rest * rest).sum(axis=1)))


def intervals(codes: Codes, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product that each coded vector can have with ``query``."""
    turned = query @ _rotations(len(query))
    low, step = turned.min(), max(np.ptp(turned) / (2 ** QUERY_BITS - 1), np.finfo(float).tiny)
    steps = np.rint((turned - low) / step).astype(np.int64)
    counted = np.zeros(codes.words.shape[1], np.int64)
    planes = _packed((steps >> np.arange(QUERY_BITS)[:, None] & 1).astype(bool))
    for bit, plane in enumerate(planes):
        ones = np.zeros(len(counted), np.uint32)
        for word, part in zip(codes.words, plane):
            ones += np.bitwise_count(word & part)
        counted += ones.astype(np.int64) << bit
    along = low * (2 * codes.ones - len(turned)) + step * (2 * counted - steps.sum())
    # What rounding the query to steps can have changed.
    rounded = np.abs(turned - low - step * steps).sum()
    nearest = np.maximum(np.abs(along) - rounded, 0)
    across = np.sqrt(np.maximum(query @ query - nearest ** 2 / codes.norm, 0))
    # A little more, for the rounding of doubles.
    spread = (np.abs(codes.scale) * rounded + codes.rest * across) * (1 + 1e-9) + 1e-9 * (1 + np.abs(codes.scale * along))
    return codes.scale * along - spread, codes.scale * along + spread


def _best(least: np.ndarray, most: np.ndarray, ids: np.ndarray, rows: np.ndarray, largest: float, query: np.ndarray,
          k: int, reaches: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each reach ``(low, high)``: ids and products of the ``k`` largest products in it, ties by id."""
    near = np.zeros(len(ids), bool)
    for low, high in reaches:
        sure = least[(least >= low) & (most <= high)]
        if len(sure) >= k:
            low = max(low, np.partition(sure, -k)[-k])
        near |= (most >= low) & (least <= high)
    ids, scores = ids[near], exact_products(query[None], rows[near], largest)[0]
    found = []
    for low, high in reaches:
        within = np.flatnonzero((scores >= low) & (scores <= high))
        if len(within) > k:
            within = within[scores[within] >= np.partition(scores[within], -k)[-k]]
        within = within[np.lexsort((ids[within], -scores[within]))][:k]
        found.append((ids[within], scores[within]))
    return found


def _index(k: int, close_percent: int, same_label: bool):
    """Looks for the best of the query's own label, or of others within reach of ``positive_score``."""
    def index(held: Rows) -> Search:
        by_label = np.argsort(held["label"], kind="stable")
        ids, labels, rows = (held[c][by_label] for c in ("vec_id", "label", "vector"))
        codes, largest = encode(rows), np.abs(rows).max()

        def search(asked: Rows):
            anchors, found = asked["anchor_id"], []
            starts = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] - 1))
            for first, last in zip(starts, [*starts[1:], len(anchors)]):
                query, label = asked["vector"][first], asked["label"][first]
                own = slice(*np.searchsorted(labels, [label, label + 1]))
                some = own if same_label else slice(None)
                least, most = intervals(Codes(codes.words[:, some], *(c[some] for c in codes[1:])), query)
                # No product reaches what is ruled out here.
                out = ids[some] == anchors[first]
                if not same_label:
                    out[own] = True
                most[out], least[out] = -np.inf, -np.inf
                if same_label:
                    reaches = [(np.finfo(float).min, np.inf)]
                else:
                    reaches = [(-(-close_percent * int(s) // 100), int(s)) for s in asked["positive_score"][first:last]]
                best = _best(least, most, ids[some], rows[some], largest, query, k, reaches)
                found += [(first + at, *one) for at, one in enumerate(best)]
            return concatenated(found)

        return search

    return index


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = TOP, negatives: int = TOP,
                   close_percent: int = CLOSE_PERCENT, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows where ``is_anchor`` holds.  A score is the inner product
    of ``floor(scale * x)`` with the anchor; the larger comes first, ties go to
    the smaller id.  An anchor's positives are its first other rows of the same
    ``label``, a whole number.  With each positive come its hard negatives: the
    first rows of other labels whose score is at most the positive's, and at
    least ``close_percent`` hundredths of it.  A positive without any has no row.

    Rows take no part if their id or label is null, or their vector is null or
    empty or holds null or non-finite components.  Only vectors of one length are
    compared.  Rows with the anchor's id count as the anchor itself; of anchors
    that share an id, the first vector in array order is used.  Empty tables give
    no rows; other columns are not read."""
    spark = vectors.sparkSession
    path = work_dir(spark, "hard_negatives")
    usable = (usable_vectors(vectors.where("label is not null"), "label")
              .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    anchors = (usable.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("vector", "label")).alias("first")).select("anchor_id", "first.*"))
    best_of_shards(anchors, usable, _index(positives, close_percent, True), positives, "long", ["anchor_id"]) \
        .write.parquet(path)
    near = spark.read.parquet(path).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Positives of equal score have the same negatives.
    asked = anchors.join(near.select("anchor_id", "positive_score").distinct(), "anchor_id")
    hard = best_of_shards(asked, usable, _index(negatives, close_percent, False), negatives, "long",
                          ["anchor_id", "positive_score"])
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

