"""Link documents whose sets of word shingles are nearly equal.

Two sets of a given similarity must share shingles among their rarest ones, so
only documents that meet in such a prefix are compared.  Prefixes adapt to the
document (Wang, Li and Feng, 2012): a longer one must share correspondingly more
shingles, and each document takes the length for which reading the lists of its
shingles and comparing what they yield is expected to cost least.

Most documents resemble no other.  Part of their shingles shows that, so the rest
is only looked at for the others.

Three things keep large groups of copies from costing their square.  Documents
with equal sets are one node.  Nodes are first compared with the likeliest of a few
others that they share shingles with, in turns, which joins most of a group.  After that,
only pairs from different components are looked for; those, all of them.  Bitmaps
of the sets tell most pairs just below the similarity before the sets are compared
(Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import hashed_text
from rillet.llm.components import components
from rillet.plans import table
from rillet.session import work_dir

WORDS = 5
PERCENT = 75
#: The most shingles that a prefix may have to share.
MOST_SHARED = 6
#: Cost of comparing two documents, in steps along a shingle's list.
COMPARING = 20.0
#: Likely partners are compared in turns, until one links less than 1 in FEW nodes.
MOST_TURNS = 12
FEW = 200
#: Shingles that a task handles at once: when it sorts them by document, and when it
#: counts the documents that have each.
SLICE_SHINGLES = 500_000
BUCKET_SHINGLES = 1_000_000
#: Bytes that tell the shingles of one bucket apart.  Buckets don't grow with the
#: data, so neither does the chance that two of a bucket's shingles are taken for one.
KEY_BYTES = 5
#: Shingles with smaller hashes, three in eight, are counted for all nodes; the others
#: only for nodes that may still have enough of them in common with others.
EARLY = np.uint64(3 << 61)
#: 64-bit numbers in a set's bitmap.
BITMAP_LONGS = 8
#: Bits for each text that is looked for: one in so many of the other texts is taken too.
FILTER_BITS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: each text's node and number of shingles, and all
    shingles, text after text, each once in a text."""
    for data, ends in hashed_text.slices(texts):
        yield _sets_of_slice(data, ends, words)


def _sets_of_slice(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = _LOWER[data]
    starts, stops = hashed_text.word_spans(data)
    word, = hashed_text.span_hashes(data, starts, stops)
    cuts = np.searchsorted(starts, ends)
    del data, starts, stops
    counts = np.diff(cuts, prepend=0)
    # A run of words is the hash of its words in order; runs at a text's end are shorter.
    runs = np.zeros(len(word), np.uint64)
    left = np.repeat(cuts.astype(np.int32), counts) - np.arange(len(word), dtype=np.int32)
    for k in range(words):
        upto = max(0, len(word) - k)
        longer = hashed_text.mixed(runs[:upto] * np.uint64(31) + word[k:] + np.uint64(k))
        np.copyto(runs[:upto], longer, where=left[:upto] > k)
        del longer
    whole = left >= words
    whole[(cuts - counts)[counts > 0]] = True
    text, runs = np.repeat(np.arange(len(ends), dtype=np.int32), counts)[whole], runs[whole]
    del word, left, whole
    runs = runs[np.lexsort((runs, text))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    text, runs = text[first], runs[first]
    sizes = np.bincount(text, minlength=len(ends))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed_text.mixed(runs ^ np.uint64(0x5BD1E995)))])
    upto = np.cumsum(sizes)
    return (sums[upto] - sums[upto - sizes]).view(np.int64), sizes, runs.view(np.int64)


def document_nodes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc_id, text_hash, node, n_shingles, n_early)``: documents with equal sets
    share a node; ``n_early`` counts the shingles below EARLY."""
    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3]
            for node, sizes, runs in _sets(batch.column("text"), words):
                text = np.repeat(np.arange(len(sizes)), sizes)
                found.append((node, sizes, np.bincount(text[runs.view(np.uint64) < EARLY], minlength=len(sizes))))
            node, sizes, early = (np.concatenate(f) for f in zip(*found))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                   "node": node, "n_shingles": sizes, "n_early": early})

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        nodes, "doc_id long, text_hash long, node long, n_shingles long, n_early long")


def _unpacked(part: pa.Table, column: str, kind: type) -> np.ndarray:
    """The numbers that all rows of ``part`` have in a binary ``column``."""
    return np.frombuffer(b"".join(part.column(column).to_pylist()), kind)


def shared_shingles(docs: DataFrame, words: int, buckets: int, early: bool, parts: int) -> DataFrame:
    """``(part, nodes, counts, shingles, found_in)``: nodes' shingles that other nodes
    have too, and how many nodes have each, for nodes dealt into ``parts`` by their hash.

    Only shingles below EARLY are looked at, or only the others.

    Shingles are dealt out by their hash.  On both ways they are packed, node after
    node with the ``counts`` of each, to spare the shuffles a row for each node or
    shingle.  From there on, a bucket's number and KEY_BYTES of the hash stand for
    the shingle."""
    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for nodes, sizes, runs in _sets(batch.column("text"), words):
                fresh = np.array([not (n in seen or seen.add(n)) for n in nodes.tolist()], bool)
                text = np.repeat(np.arange(len(nodes)), sizes)
                kept = fresh[text] & ((runs.view(np.uint64) < EARLY) == early)
                text, runs = text[kept], runs[kept]
                bucket = (runs.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
                order = np.lexsort((text, bucket))
                bucket, text, runs = bucket[order], text[order], runs[order]
                edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                rows = []
                for b in np.flatnonzero(np.diff(edges)):
                    held, count = np.unique(text[edges[b]:edges[b + 1]], return_counts=True)
                    rows.append((b, nodes[held].tobytes(), count.astype(np.int32).tobytes(),
                                 runs[edges[b]:edges[b + 1], None].view(np.uint8)[:, :KEY_BYTES].tobytes()))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.record_batch([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                                          names=["bucket", "nodes", "counts", "shingles"])

    def counted(part: pa.Table) -> pa.Table:
        node = np.repeat(_unpacked(part, "nodes", np.int64), _unpacked(part, "counts", np.int32))
        keys = _unpacked(part, "shingles", np.uint8).reshape(-1, KEY_BYTES)
        runs = np.zeros((len(keys), 8), np.uint8)
        runs[:, :KEY_BYTES] = keys
        runs = runs.view(np.int64)[:, 0] + (2 * part.column("bucket")[0].as_py() + early << 8 * KEY_BYTES)
        order = np.lexsort((node, runs))
        node, runs = node[order], runs[order]
        # The same node may come from several tasks.
        once = np.ones(len(runs), bool)
        once[1:] = (runs[1:] != runs[:-1]) | (node[1:] != node[:-1])
        node, runs = node[once], runs[once]
        starts = np.flatnonzero(np.diff(runs, prepend=~runs[:1]))
        found_in = np.repeat(np.diff(starts, append=len(runs)), np.diff(starts, append=len(runs)))
        shared = np.flatnonzero(found_in > 1)
        to = _part_of(node[shared], parts)
        order = np.lexsort((node[shared], to))
        shared, to = shared[order], to[order]
        edges = np.searchsorted(to, np.arange(parts + 1))
        rows = []
        for p in np.flatnonzero(np.diff(edges)):
            some = shared[edges[p]:edges[p + 1]]
            held, count = np.unique(node[some], return_counts=True)
            rows.append((p, held.tobytes(), count.astype(np.int32).tobytes(), runs[some].tobytes(),
                         found_in[some].astype(np.int32).tobytes()))
        return pa.table([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 5, [pa.int32()] + [pa.binary()] * 4)],
                        names=["part", "nodes", "counts", "shingles", "found_in"])

    return (docs.select("text").mapInArrow(dealt, "bucket int, nodes binary, counts binary, shingles binary")
            .groupBy("bucket").applyInArrow(counted, "part int, nodes binary, counts binary, shingles binary, found_in binary"))


def _part_of(nodes: np.ndarray, parts: int) -> np.ndarray:
    return (nodes.view(np.uint64) >> np.uint64(33)).astype(np.int64) % parts


def _with_shared(nodes: DataFrame, found: DataFrame, parts: int, percent: int) -> DataFrame:
    """``nodes`` that may be similar to another, with all ``shingles`` known to be shared, the rarest first.

    ``found`` is what :func:`shared_shingles` gives for them, ``looked_at`` how many
    of a node's shingles were looked at so far.  A node that is similar to another
    has few shingles alone."""
    def gathered(nodes: pa.Table, found: pa.Table) -> pa.Table:
        nodes = nodes.drop_columns("part").sort_by("node").combine_chunks()
        node, size, looked_at = (nodes.column(c).to_numpy() for c in ("node", "n_shingles", "looked_at"))
        known = nodes.column("shingles").combine_chunks()
        owner = np.repeat(_unpacked(found, "nodes", np.int64), _unpacked(found, "counts", np.int32))
        row = np.searchsorted(node, owner)
        there = np.flatnonzero(np.append(node, 0)[row] == owner) if len(node) else np.zeros(0, np.int64)
        row = np.concatenate([np.repeat(np.arange(len(node)), known.value_lengths().to_numpy()), row[there]])
        found_in = np.concatenate([known.flatten().field("found_in").to_numpy(),
                                   _unpacked(found, "found_in", np.int32)[there]]).astype(np.int64)
        shingle = np.concatenate([known.flatten().field("shingle").to_numpy(), _unpacked(found, "shingles", np.int64)[there]])
        shared = np.bincount(row, minlength=len(node))
        possible = 100 * (looked_at - shared) <= (100 - percent) * size
        order = np.lexsort((shingle, found_in, row))
        order = order[possible[row[order]]]
        cuts = np.concatenate([[0], np.cumsum(shared[possible])]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([found_in[order], shingle[order]], ["found_in", "shingle"])
        return (nodes.filter(pa.array(possible)).drop_columns(["looked_at", "shingles"])
                .append_column("shingles", pa.ListArray.from_arrays(cuts, pairs)))

    # The same as _part_of.
    part = (F.shiftrightunsigned("node", 33) % parts).cast("int")
    kept = nodes.drop("looked_at", "shingles")
    return (nodes.withColumn("part", part).groupBy("part").cogroup(found.groupBy("part"))
            .applyInArrow(gathered, ", ".join(f"{c} {kind}" for c, kind in kept.dtypes)
                          + ", shingles array<struct<found_in: long, shingle: long>>"))


def adaptive_prefixes(sets: DataFrame, percent: int, most_shared: int = MOST_SHARED) -> DataFrame:
    """``(shingle, node, n_shingles, before, after, level, shared)`` from
    ``(node, n_shingles, shingles)``, where shingles that other nodes have come in
    order, the rarest first, as ``(found_in, shingle)``.

    ``before`` and ``after`` count those on either side of the shingle.

    ``shared`` is how many shingles the node's prefix must share, and ``level``
    the smallest such number for which the shingle is in its prefix.  Shingles
    that no other node has come first in the order, and take their places."""
    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _in_slices(batches):
            yield _prefixes_of(some, percent, most_shared)

    needed = F.ceil(percent * F.col("n_shingles") / 100)
    # What comes after these is beyond the longest prefix.
    kept = F.greatest(F.lit(0), F.size("shingles") - needed + F.least(F.lit(most_shared), needed)).cast("int")
    return sets.select("node", "n_shingles", F.size("shingles").alias("n_shared"), F.slice("shingles", 1, kept).alias("shingles")) \
        .mapInArrow(prefixes, "shingle long, node long, n_shingles long, before int, after int, level int, shared int")


def _in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs that have about SLICE_SHINGLES ``shingles``."""
    for batch in batches:
        ends = batch.column("shingles").offsets.to_numpy()[1:] - batch.column("shingles").offsets[0].as_py()
        first = 0
        while first < len(batch):
            upto = (ends[first - 1] if first else 0) + SLICE_SHINGLES
            last = max(first + 1, int(np.searchsorted(ends, upto, "right")))
            yield batch.slice(first, last - first)
            first = last


def _prefixes_of(sets: pa.RecordBatch, percent: int, most_shared: int) -> pa.RecordBatch:
    node, size, lengths = (sets.column(c).to_numpy() for c in ("node", "n_shingles", "n_shared"))
    kept, shingles = sets.column("shingles").value_lengths().to_numpy(), sets.column("shingles").flatten()
    needed = -(-percent * size // 100)
    most = np.minimum(most_shared, needed)
    row = np.repeat(np.arange(len(node)), kept)
    before = np.arange(len(row)) - np.repeat(np.cumsum(kept) - kept, kept)
    level = np.maximum(1, before + 1 + (needed - lengths)[row])
    # Costs of a prefix that must share 1, 2, ... shingles.
    met = np.bincount(row * most_shared + level - 1, shingles.field("found_in").to_numpy() - 1, len(node) * most_shared)
    steps, shared = met.reshape(-1, most_shared).cumsum(axis=1), np.arange(1, most_shared + 1)
    # At most a share of 1 / n of the documents met are met n times.
    cost = np.where(shared <= most[:, None], steps + COMPARING * steps / shared, np.inf)
    shared = np.argmin(cost, axis=1) + 1
    return pa.record_batch({
        "shingle": shingles.field("shingle"), "node": node[row], "n_shingles": size[row],
        "before": before.astype(np.int32), "after": (lengths[row] - 1 - before).astype(np.int32),
        "level": level.astype(np.int32), "shared": shared[row].astype(np.int32)})


def set_bitmaps(sets: DataFrame) -> DataFrame:
    """``(node, n_shingles, own, bits)``: how many shingles a node has, how many of
    them alone, and a bitmap in which each of the others turns one bit over.

    Two sets differ in at least as many shingles as their bitmaps in bits."""
    size = 64 * BITMAP_LONGS

    def bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            shingles, lengths = batch.column("shingles"), batch.column("shingles").value_lengths().to_numpy()
            hashes = hashed_text.mixed(shingles.flatten().to_numpy().view(np.uint64))
            bit = (hashes >> np.uint64(32)).astype(np.int64) % size
            turned = np.bincount(np.repeat(np.arange(len(batch)), lengths) * size + bit, minlength=len(batch) * size)
            bits = np.packbits((turned & 1).astype(np.uint8)).view(np.int64)
            yield pa.record_batch({
                "node": batch.column("node"), "n_shingles": batch.column("n_shingles"),
                "own": batch.column("n_shingles").to_numpy() - lengths,
                "bits": pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, BITMAP_LONGS, dtype=np.int32), bits)})

    return sets.select("node", "n_shingles", F.col("shingles.shingle").alias("shingles")).mapInArrow(
        bitmaps, "node long, n_shingles long, own long, bits array<long>")


def _apart() -> Column:
    """In how many shingles ``a`` and ``b`` differ at least, by their bitmaps."""
    apart = F.col("a.own") + F.col("b.own")
    for i in range(BITMAP_LONGS):
        apart += F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i]))
    return apart


def _may_be_similar(percent: int) -> Column:
    """False if the bitmaps of ``a`` and ``b`` show that they differ in too many shingles."""
    return (100 + percent) * _apart() <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that reach the similarity, by their whole sets.

    Pairs are written to the new folder ``path`` first: only sets that are in some
    pair are then shuffled, and few pairs go to the sets instead."""
    pairs.write.parquet(path)
    pairs = sets.sparkSession.read.parquet(path)

    def side(name: str) -> DataFrame:
        return (sets.join(pairs.select(F.col(name).alias("node")).distinct(), "node", "left_semi")
                .select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                        F.transform("shingles", lambda s: s["shingle"]).alias(f"s_{name}")))

    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _placed(prefixes: DataFrame, known: DataFrame) -> DataFrame:
    """Prefixes with each node's ``component`` and the ``home`` of each shingle,
    the component that most of its nodes are in; only shingles of several components."""
    placed = prefixes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    homes = (placed.groupBy("shingle", "component").count()
             .groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("home"),
                                     F.count("*").alias("components"))
             .where("components > 1"))
    return placed.join(homes, "shingle")


def _likely_partners(prefixes: DataFrame, known: DataFrame, bitmaps: DataFrame, percent: int, turn: int) -> DataFrame:
    """``(a, b)``: for each node away from home, the node that is nearest by its
    bitmap among one of the home for each shingle of its prefix; others each ``turn``.

    The first turn takes the nodes with the fewest shingles of their own: what
    copies were made from, or what is nearest to it, links to most of them.  Later
    ones take any, for each shingle another: in a group of copies that differ
    much, a node links to few of the others."""
    placed = _placed(prefixes.where("level = 1"), known)
    order = F.col("n_shingles") - F.col("before") - F.col("after") if turn == 0 else F.xxhash64("node", "shingle", F.lit(turn))
    hosts = (placed.where("component = home").groupBy("shingle")
             .agg(F.min(F.struct(order, F.xxhash64("node"), "node"))["node"].alias("host")))
    met = placed.where("component <> home").join(hosts, "shingle").select("node", "host").distinct().alias("met")
    nearest = Window.partitionBy("a").orderBy("apart", "b")
    return (met.join(bitmaps.alias("a"), F.col("met.node") == F.col("a.node"))
            .join(bitmaps.alias("b"), F.col("met.host") == F.col("b.node")).where(_may_be_similar(percent))
            .select(F.col("met.node").alias("a"), F.col("met.host").alias("b"),
                    (_apart() / (F.col("a.n_shingles") + F.col("b.n_shingles"))).alias("apart"))
            .withColumn("rank", F.row_number().over(nearest)).where("rank = 1").select("a", "b"))


def _candidates(prefixes: DataFrame, known: DataFrame, bitmaps: DataFrame, percent: int, path: str) -> DataFrame:
    """``(a, b)``: all pairs of different components whose prefixes share enough.

    Every such pair has a node away from home, so only those are matched with a
    shingle's list.  Both sets are in one order, so what they share lies before the
    shingle in both or after it in both; the shorter sides bound how much that is.
    Up to the last shingle that two prefixes share, the count is known.

    What is left of the prefixes is written to the new folder ``path`` before it
    gets the bitmaps."""
    _placed(prefixes, known).write.parquet(path)
    placed = prefixes.sparkSession.read.parquet(path).drop("n_shingles").join(bitmaps, "node")
    a, b = placed.where("component <> home").alias("a"), placed.alias("b")
    most = F.least("a.before", "b.before") + 1 + F.least("a.after", "b.after")
    both = F.col("a.n_shingles") + F.col("b.n_shingles")
    met = (a.join(b, F.col("a.shingle") == F.col("b.shingle"))
           .where((F.col("a.component") != F.col("b.component")) & ((100 + percent) * most >= percent * both)
                  & _may_be_similar(percent)
                  & ((F.col("b.component") == F.col("b.home")) | (F.col("a.node") < F.col("b.node"))))
           .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"),
                   F.greatest("a.level", "b.level").alias("level"), both.alias("both"),
                   F.least("a.after", "b.after").alias("after"),
                   F.when(F.col("a.node") < F.col("b.node"), F.col("a.shared")).otherwise(F.col("b.shared")).alias("shared")))
    return (met.where("level <= shared").groupBy("a", "b")
            .agg(F.count("*").alias("common"), F.min("after").alias("after"),
                 F.first("shared").alias("shared"), F.first("both").alias("both"))
            .where((F.col("common") >= F.col("shared"))
                   & ((100 + percent) * (F.col("common") + F.col("after")) >= percent * F.col("both")))
            .select("a", "b"))


def _first(doc_id: str, text_hash: str) -> Column:
    """Orders documents by id, those without one last, and tells texts of one id apart."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"),
                    F.col(text_hash).alias("text_hash"))


def _first_of_row() -> Column:
    """:func:`_first` of a document's own columns."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"))


def _texts_among(docs: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """``text`` of the rows of ``docs`` whose hash is one of ``count`` in ``wanted``, and of a few others.

    Bitmaps of the hashes go to the texts, since shuffling all texts to find some would cost far more."""
    place = F.pmod("text_hash", F.lit(FILTER_BITS * count + 1)) + 1
    bitmaps = (wanted.select(F.bitmap_bucket_number(place).alias("number"), F.bitmap_bit_position(place).alias("bit"))
               .repartition("number").groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bits")))
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).select(
        "text", F.bitmap_bucket_number(place).alias("number"), F.bitmap_bit_position(place).alias("bit"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bitmaps), "number").where(F.getbit(byte, F.col("bit") % 8) == 1).select("text")


def _shared_sets(docs: DataFrame, nodes: DataFrame, words: int, percent: int, path: str) -> DataFrame:
    """``(node, n_shingles, shingles)`` of nodes that may be similar to another, with
    the shingles that others have, as :func:`adaptive_prefixes` takes them.

    Those of its early shingles that a node has alone are often too many already."""
    spark = docs.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def looked_at(nodes: DataFrame, texts: DataFrame, shingles: int, early: bool) -> DataFrame:
        buckets, parts = (max(n, shingles // BUCKET_SHINGLES) for n in (2 * least, least))
        return _with_shared(nodes, shared_shingles(texts, words, buckets, early, parts), parts, percent)

    none = F.array().cast("array<struct<found_in: long, shingle: long>>")
    first = nodes.select("node", "n_shingles", F.col("first.text_hash").alias("text_hash"),
                         F.col("n_early").alias("looked_at"), none.alias("shingles"))
    looked_at(first, docs, nodes.agg(F.sum("n_early")).first()[0] or 0, True).write.parquet(f"{path}/possible")
    possible = spark.read.parquet(f"{path}/possible")
    count, shingles = possible.agg(F.count("*"), F.sum("n_shingles")).first()
    (looked_at(possible.select("node", "n_shingles", F.col("n_shingles").alias("looked_at"), "shingles"),
               _texts_among(docs, possible, count), shingles or 0, False)
     .write.parquet(f"{path}/sets"))
    return spark.read.parquet(f"{path}/sets")


def _groups(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """All rows' :func:`document_nodes`, and ``(node, component, first)`` of each
    node with shingles, where ``first`` is the node's first document."""
    spark = docs.sparkSession
    path = work_dir(spark, "near_duplicates")
    document_nodes(docs, words).write.parquet(f"{path}/nodes")
    members = spark.read.parquet(f"{path}/nodes")
    nodes = members.where("n_shingles > 0").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("n_early").alias("n_early"),
        F.min(_first("doc_id", "text_hash")).alias("first"))

    sets = _shared_sets(docs, nodes, words, percent, path)
    adaptive_prefixes(sets, percent).write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")
    set_bitmaps(sets).write.parquet(f"{path}/bitmaps")
    bitmaps = spark.read.parquet(f"{path}/bitmaps")

    joined = spark.range(0).select(F.col("id").alias("node"), F.col("id").alias("component"))
    total = sets.count()
    for turn in range(MOST_TURNS):
        pairs = _likely_partners(prefixes, joined, bitmaps, percent, turn)
        _similar(pairs, sets, percent, f"{path}/pairs={turn}").write.parquet(f"{path}/links={turn}")
        links = spark.read.parquet(f"{path}/links={turn}")
        joined = components(links.union(joined), f"{path}/components={turn}")
        if links.count() * FEW <= total:
            break
    pairs = _candidates(prefixes, joined, bitmaps, percent, f"{path}/unjoined")
    _similar(pairs, sets, percent, f"{path}/pairs=all").write.parquet(f"{path}/links=all")
    groups = components(spark.read.parquet(f"{path}/links=all").union(joined), f"{path}/all")

    return members, nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "first")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Words are what stands between white space, A-Z in lower case.  A document's
    set has its runs of ``words`` words, or all its words as one run if they are
    fewer.  Two documents link when their sets share ``percent`` in a hundred of
    what both have; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Null, empty and blank texts have empty sets and
    link to nothing.  Rows that share an id are one document for that purpose if
    their texts are equal, else each has its own links.  An empty table gives no
    rows; further columns are not read.

    Runs are compared by 64-bit hashes."""
    members, placed = _groups(docs, words, percent)
    least = placed.groupBy("component").agg(F.min("first").alias("least"))
    ids = placed.join(least, "component").select(
        "node", F.when(~F.col("least.no_id"), F.col("least.id")).alias("component_id"))
    return (members.join(ids, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs``, all columns, for each group of near duplicates: one with its smallest id.

    Texts without words are in no group; of those, rows that repeat id and text are kept once."""
    members, placed = _groups(docs, words, percent)
    first = placed.groupBy("component").agg(F.min("first").alias("first")).select("first.*").union(
        members.where("n_shingles = 0").select(_first("doc_id", "text_hash").alias("first")).select("first.*"))
    # The row itself is one column, so that its names can't clash with these.
    # Maps have no hash.
    others = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind])
    keyed = docs.select(F.struct("*").alias("row"), _first_of_row().alias("first"), others.alias("others")) \
        .select("row", "others", "first.*")
    repeats = Window.partitionBy(*first.columns).orderBy("others")
    return (keyed.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
            .join(first, first.columns, "left_semi").select("row.*"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(table(data_dir, "documents")))
