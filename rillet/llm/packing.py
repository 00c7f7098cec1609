"""Pack documents into token sequences of fixed size by best fit.

Documents longer than a sequence are cut; the pieces are placed from the
longest down, each into the smallest gap that holds it.  That is done in a few
bulk steps, each for one band of lengths:

1. Pieces and gaps are ordered by size and numbered among their equals.
2. A sweep from the longest piece down gives each length its successor gaps.
   Equal pieces and equal gaps are alike, so it works on their counts, of which
   there are no more than a sequence has places, however many documents there are.
3. Where many pieces want the same gaps, their numbers decide: the n-th piece
   gets the n-th gap.  Tasks look that up for all pieces side by side.
4. The gaps shrink by what they took, and the next band follows.

The result is the one of best-fit decreasing, piece by piece.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import tokens
from rillet.llm.numbering import numbered
from rillet.plans import table
from rillet.session import work_dir

SEQUENCE_TOKENS = 4096
#: Each step takes the pieces longer than this share of a sequence.
BANDS = (1 / 2, 1 / 4, 1 / 16, 0)

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of each document's ids in
    pieces of at most ``size``; ``with_ids`` adds them as 32-bit integers."""
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = tokens.encode(batch.column("text"), tokenizer)
            number = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * size
            length = np.minimum(size, counts[doc] - start)
            ends = np.cumsum(length)
            parts = [ids[e - n:e].tobytes() for e, n in zip(ends, length)]
            columns = {"doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                       "start": start, "length": length, "ids_crc32": [zlib.crc32(p) for p in parts]}
            yield pa.record_batch(columns | ({"ids": pa.array(parts, pa.binary())} if with_ids else {}))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, _PIECES + ", ids binary" * with_ids)


def sweep(pieces: dict[int, int], gaps: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Give ``pieces`` (count by length) their places in ``gaps`` (count by size).

    Rows are (length, first piece, gap, first gap, pieces in each, offset): the
    pieces of that length from that number on go, so many to each, to the gaps
    of that size from that number on.  Gaps of ``size`` are new sequences; there
    are as many as needed."""
    # By what is left in a gap: runs of (gap, first of them, how many).
    free: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for gap, count in gaps.items():
        free[gap].append((gap, 0, count))
    order = sorted(free)
    opened = 0
    moves = []

    def release(left: int, run: tuple[int, int, int]) -> None:
        if left and run[2]:
            if not free[left]:
                bisect.insort(order, left)
            free[left].append(run)

    for length in sorted(pieces, reverse=True):
        first, total = 0, pieces[length]
        while first < total:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                left = order[at]
                gap, seat, count = free[left].pop()
                if not free[left]:
                    order.pop(at)
            else:
                left, gap, seat = size, size, opened
                count = -(-(total - first) // (size // length))
                opened += count
            each = min(left // length, total - first)
            used = min(count, (total - first) // each)
            moves.append((length, first, gap, seat, each, gap - left))
            first += used * each
            release(left - each * length, (gap, seat, used))
            release(left, (gap, seat + used, count - used))
    return moves


def _assign(pieces: DataFrame, moves: list[tuple]) -> DataFrame:
    """Look up ``gap``, ``seat`` (the gap's number) and ``offset`` in it for numbered pieces."""
    columns = np.array(sorted(moves), dtype=np.int64).T
    keys = (columns[0] << 44) + columns[1]

    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 44) + batch["number"].to_numpy(), "right") - 1
            _, first, gap, seat, each, offset = columns[:, at]
            turn, place = np.divmod(batch["number"] - first, each)
            yield batch.drop(columns="number").assign(gap=gap, seat=seat + turn, offset=offset + place * batch["length"])

    return pieces.mapInPandas(look_up, _PIECES + ", gap long, seat long, offset long")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, bands: Iterable[float] = BANDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (see ``cut_pieces``).

    Every piece gets a place of its own, sequences have no gaps but at their
    end, and pieces aren't reordered within a document.  Repeated rows are
    pieces like any other; an empty table gives no rows."""
    spark = pieces.sparkSession
    path = work_dir(spark, "packing")
    pieces.select("doc_id", "piece", "start", "length", "ids_crc32").write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    upper, opened, placed = size, 0, None
    for step, share in enumerate(bands):
        lower = int(share * size)
        here = {n: c for n, c in sizes.items() if lower < n <= upper}
        band = pieces.where((F.col("length") > lower) & (F.col("length") <= upper))
        upper = lower
        if not here:
            continue
        if placed is None:
            gaps = spark.createDataFrame([], "sequence_id long, gap long")
        else:
            gaps = (placed.groupBy("sequence_id").agg((size - F.sum("length")).alias("gap"))
                    .where(F.col("gap") > 0))
        counts = {r["gap"]: r["count"] for r in gaps.groupBy("gap").count().toLocalIterator()}
        moves = sweep(here, counts, size)
        assigned = _assign(numbered(band, "length", "doc_id", "number", sum(here.values())), moves)
        seats = numbered(gaps, "gap", "sequence_id", "seat", sum(counts.values()))
        (assigned.join(seats, ["gap", "seat"], "left")
         .withColumn("sequence_id", F.coalesce("sequence_id", F.col("seat") + opened))
         .withColumn("offset", size - F.col("gap") + F.col("offset"))
         .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
         .write.parquet(f"{path}/placed/step={step}"))
        placed = spark.read.parquet(f"{path}/placed").drop("step")
        opened = placed.agg(F.max("sequence_id")).first()[0] + 1
    if placed is None:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for
    every piece of ``docs``.  Null texts count as empty and have an end id only."""
    return pack(cut_pieces(docs, tokenizer, size), size)


def sequences(packed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from placed pieces and the same pieces with their
    ids; a sequence never holds more than its fixed size."""
    parts = packed.select("doc_id", "piece", "ids_crc32", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids_crc32", "ids").distinct(), ["doc_id", "piece", "ids_crc32"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(table(data_dir, "documents")), tokens.read_tokenizer())
