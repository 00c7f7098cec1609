"""Token ids in compressed files with an index for reading single documents.

A file set is a folder with two Parquet tables.  ``dictionary`` has one row: a
zstandard dictionary trained on the serialized ids of a sample of documents,
and its hash.  ``segments`` has one row for each run of documents in ascending
id order: their ids, numbers of tokens and frame offsets, then ``frames``, in
which every document is compressed on its own.  A reader finds a document by
the segment's first and last id, cuts its frame out by the offset and
decompresses nothing else.  Every segment names the hash of its dictionary.

Null texts count as empty, and each document ends with an end id.  Documents
without an id come first; rows that share an id keep one frame each.  Other
columns of the input are not read.  An empty table gives an empty file set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import tokens
from rillet.plans import table
from rillet.session import work_dir

SAMPLE_DOCS = 1000
SAMPLE_IDS = 50_000
DICTIONARY_BYTES = 64 << 10
SEGMENT_BYTES = 1 << 20

_SEGMENTS = ("first_id long, last_id long, dictionary_hash string, doc_ids array<long>, n_tokens array<long>, "
             "offsets array<long>, frames binary, part long, tokens_before long")
_DOCUMENTS = "doc_id long, part long, start_in_part long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, tokenizer: str, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A dictionary for the documents' ids, from about ``sample_docs`` of them,
    chosen by a hash of their id, with at most SAMPLE_IDS ids of each.  Too few
    documents to train on give an empty one."""
    import zstandard

    share = max(1, docs.count() // sample_docs)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text").limit(4 * sample_docs)

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = tokens.encode(batch.column("text"), tokenizer)
            starts = np.cumsum(sizes) - sizes
            yield pa.record_batch({"ids": pa.array(
                [ids[s:s + min(n, SAMPLE_IDS)].tobytes() for s, n in zip(starts, sizes)], pa.binary())})

    samples = [bytes(r["ids"]) for r in chosen.mapInArrow(serialized, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, files: int | None = None) -> None:
    """Encode ``(doc_id, text)`` and write the file set to the new folder ``path``.

    Documents are dealt to ``files`` tasks by ranges of their id; each task
    holds one segment in memory at a time."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        compress = zstandard.ZstdCompressor(level=3, **_codec(dictionary)).compress
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        sizes: list[int] = []
        frames: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in frames])
            row = (doc_ids[0], doc_ids[-1], digest, doc_ids, sizes, [0, *ends.tolist()], b"".join(frames),
                   part, before)
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, layout)], schema=layout)

        held = 0
        for batch in batches:
            ids, counts = tokens.encode(batch.column("text"), tokenizer)
            at = 0
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
                frames.append(compress(ids[at:at + n].tobytes()))
                doc_ids.append(doc_id)
                sizes.append(n)
                at, held = at + n, held + len(frames[-1])
                if held >= SEGMENT_BYTES:
                    yield segment()
                    before, held = before + sum(sizes), 0
                    doc_ids, sizes, frames = [], [], []
        if doc_ids:
            yield segment()

    layout = pa.schema([("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_hash", pa.string()),
                        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                        ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()), ("part", pa.int64()),
                        ("tokens_before", pa.int64())])
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(segments, _SEGMENTS)
         .write.option("compression", "none").parquet(f"{path}/segments"))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, or only of ``doc_ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers."""
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    segments = spark.read.parquet(f"{path}/segments")
    # One row for each file, in document order.
    ahead = Window.orderBy(F.col("first_id").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part")
             .agg(F.min_by("first_id", "tokens_before").alias("first_id"),
                  F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
             .select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("part_start")))
    if doc_ids is not None:
        near = F.lit(False)
        for one in doc_ids:
            near = near | ((F.col("first_id") <= one) & (F.col("last_id") >= one))
        segments = segments.where(near)
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        decompress = zstandard.ZstdDecompressor(**_codec(bytes(dictionary))).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"segment needs dictionary {row['dictionary_hash']}, the folder has {digest}")
                start = row["tokens_before"]
                found = []
                for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["n_tokens"])):
                    if wanted is None or doc_id in wanted:
                        frame = row["frames"][row["offsets"][k]:row["offsets"][k + 1]]
                        found.append((doc_id, row["part"], start, n, decompress(frame)))
                    start += n
                if found:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                          names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    return (segments.select("dictionary_hash", "doc_ids", "n_tokens", "offsets", "frames", "part", "tokens_before")
            .mapInArrow(documents, _DOCUMENTS)
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` and read them back, with a checksum
    of each document's ids instead of the ids."""
    path = work_dir(spark, "token_files")
    docs = spark.read.parquet(table(data_dir, "documents"))
    write_token_files(docs, path, tokens.read_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
