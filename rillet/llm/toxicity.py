"""Toxic passages by maximum-scoring segments, and a score for each document.

**Words.**  Labelled documents give each word and each short word beginning its
log-odds between toxic and clean documents.  A Dirichlet prior holds rare ones
back, and only the lower end of the interval counts, so a word must be toxic
beyond chance.  The words that are make a lexicon; all others cost a little.

**Passages.**  One scan over the words finds every maximal segment: a passage
that no shorter or longer one around it beats (Ruzzo and Tompa, 1999).

**Documents.**  The best passage of a long clean text scores higher than that
of a short one.  Extreme-value theory says by how much (Karlin and Altschul,
1990, 1993), so passages are set against what chance gives in as many words,
and summed.  Labelled documents that the lexicon hasn't seen set the last two
numbers: how dense chance passages are, and where even odds lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import hashed_text
from rillet.llm.training_rows import held_out, training_texts
from rillet.plans import table
from rillet.session import work_dir

TRAINING_DOCS = 12_000
#: Lengths in bytes of the word beginnings that are tokens beside the word.
BEGINNINGS = (3, 4, 5, 6)
PRIOR = 0.5
PRIOR_SHARE = 0.002
DEVIATIONS = 3.0
COST = 0.25
#: What a word must score to do so again right after itself: twice as common in
#: toxic documents.  Weaker hints would add up to a toxic passage by repetition alone.
REPEATABLE = math.log(2)
#: One in so many training documents calibrates.
CALIBRATING = 5
LEAST_DOCS = 3
#: A passage is significant if chance gives less than exp(-SIGNIFICANT) like it in a text.
SIGNIFICANT = 3.0

#: Tokens keep so many bits free for the number of a text in its slice of a batch.
_TEXT_BITS = np.uint64(23)
_NOT_WORD = np.ones(256, bool)
_NOT_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Model(NamedTuple):
    tokens: np.ndarray
    scores: np.ndarray
    scale: float = 1.0
    density: float = 1.0
    even: float = 3.0


def word_tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and end of each word, and the hashes of its beginnings and itself."""
    data = _LOWER[data]
    starts, ends = hashed_text.word_spans(data, _NOT_WORD)
    cuts = [np.minimum(ends, starts + n) for n in BEGINNINGS] + [ends]
    hashes = hashed_text.span_hashes(data, starts, *cuts)
    # The last bit tells a word from the beginning of a longer one.
    return starts, ends, [(h >> _TEXT_BITS << np.uint64(1)) | (cut == ends) for h, cut in zip(hashes, cuts)]


def _token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each token stands."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        at = 0
        for data, ends in hashed_text.slices(batch.column("text")):
            starts, _, tokens = word_tokens(data)
            text = np.searchsorted(ends, starts, "right").astype(np.uint64)
            bits = _TEXT_BITS - np.uint64(1)
            pairs = np.unique(np.concatenate([(t << bits) | text for t in tokens]))
            token, where = np.unique(pairs >> bits, return_inverse=True)
            text = (pairs & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            toxic = np.bincount(where, labels[at + text], len(token)).astype(np.int64)
            yield pa.record_batch({"token": token.astype(np.int64), "toxic": toxic,
                                   "clean": np.bincount(where, minlength=len(token)) - toxic})
            at += len(ends)


def lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Toxic tokens in order of their hash, their scores, and the scale at which
    a clean text's words are as likely to gain as to lose.

    ``texts`` is ``(text, label)`` and of bounded size."""
    docs = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = docs.get(0, 0), docs.get(1, 0)
    if not clean or not toxic:
        return np.zeros(0, np.uint64), np.zeros(0), 1.0
    share = toxic / (clean + toxic)
    prior = F.lit(2 * PRIOR) + PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    in_toxic, in_clean = F.col("toxic") + prior * share, F.col("clean") + prior * (1 - share)
    odds = F.log(in_toxic / toxic) - F.log(in_clean / clean)
    rows = (texts.mapInArrow(_token_counts, "token long, toxic long, clean long")
            .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= LEAST_DOCS)
            .select("token", (odds - DEVIATIONS * F.sqrt(1 / in_toxic + 1 / in_clean)).alias("score"),
                    (in_clean / clean).alias("clean_share"))
            .where("score > 0").toPandas())
    tokens = rows["token"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(tokens)
    scores = rows["score"].to_numpy(float)
    words = texts.select(F.avg(F.size(F.split("text", r"\s+")))).first()[0]
    return tokens[order], scores[order], _scale(scores, rows["clean_share"].to_numpy(float) / max(1.0, words))


def _scale(scores: np.ndarray, odds: np.ndarray) -> float:
    """The positive root of E[exp(x * score)] = 1 for the words of clean texts."""
    odds = odds / max(1.0, 2 * odds.sum())
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        mean = (odds * np.exp(np.minimum(x * scores, 500.0))).sum() + (1 - odds.sum()) * math.exp(-x * COST)
        low, high = (x, high) if mean < 1 else (low, x)
    return max(low, 0.05)


def maximal_segments(places: np.ndarray, scores: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first word, last word, score).

    ``places`` and ``scores`` are of the words that gain; every other word costs
    ``cost``.  Each segment knows the last one before it that starts from a
    lower total, so the scan takes linear time."""
    # First word, last word, total before, total after, place in the list of the lower one.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(places.tolist(), scores.tolist()):
        first, before = place, total - cost * (place - last - 1)
        total, last = before + gain, place
        lower = len(found) - 1
        while lower >= 0:
            if found[lower][2] >= before:
                lower = found[lower][4]
            elif found[lower][3] < total:
                first, _, before, _, below = found[lower]
                del found[lower:]
                lower = below
            else:
                break
        found.append((first, place, before, total, lower))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def evidence(segments: list[tuple[int, int, float]], words: int, model: Model) -> float:
    """How far the significant passages together exceed chance in a text of
    ``words`` words; without any, how far the best one falls short of it or exceeds it."""
    chance = math.log(model.density * max(1, words))
    beyond = [model.scale * score - chance for _, _, score in segments]
    return sum(x for x in beyond if x > SIGNIFICANT) or max(beyond, default=min(0.0, -chance))


def _scan(texts: pa.Array, model: Model) -> Iterator[tuple[int, list[tuple[int, int, float]], np.ndarray, np.ndarray]]:
    """For each text: its words, its segments, and the byte spans of its words."""
    for data, ends in hashed_text.slices(texts):
        starts, stops, tokens = word_tokens(data)
        gains = np.zeros(len(starts))
        if len(model.tokens):
            for hashes in tokens:
                at = np.minimum(np.searchsorted(model.tokens, hashes), len(model.tokens) - 1)
                gains = np.maximum(gains, np.where(model.tokens[at] == hashes, model.scores[at], 0.0))
        cuts = np.searchsorted(starts, ends)
        again = np.zeros(len(starts), bool)
        again[1:] = tokens[-1][1:] == tokens[-1][:-1]
        again[cuts[cuts < len(starts)]] = False
        gains[again & (gains < REPEATABLE)] = 0.0
        gaining = np.flatnonzero(gains)
        hits = np.searchsorted(gaining, cuts)
        first = hit = begin = 0
        for end, word, upto in zip(ends.tolist(), cuts.tolist(), hits.tolist()):
            segments = maximal_segments(gaining[hit:upto] - first, gains[gaining[hit:upto]]) if upto > hit else []
            yield word - first, segments, starts[first:word] - begin, stops[first:word] - begin
            first, hit, begin = word, upto, end


def calibrate(model: Model, texts: DataFrame) -> Model:
    """Set density and even odds by ``(text, label)`` that the lexicon hasn't seen."""
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, [s for _, _, s in segments]) for n, segments, _, _ in _scan(batch.column("text"), model)]
            yield pa.record_batch({"label": batch.column("label"), "words": pa.array([r[0] for r in rows], pa.int64()),
                                   "scores": pa.array([r[1] for r in rows], pa.list_(pa.float64()))})

    rows = texts.select("text", "label").mapInArrow(found, "label int, words long, scores array<double>").collect()
    clean = [r for r in rows if r["label"] == 0]
    if not clean or len(clean) == len(rows):
        return model
    # Chance passages above t have density * words * exp(-t) in a text; t = 1 is where they are still many.
    many = sum(model.scale * s > 1 for r in clean for s in r["scores"])
    model = model._replace(density=(many + 1) * math.e / (sum(r["words"] for r in clean) + 1))
    known = sorted((evidence([(0, 0, s) for s in r["scores"]], r["words"], model), r["label"]) for r in rows)
    values, labels = np.array([k[0] for k in known]), np.array([k[1] for k in known])
    # Errors if all from place i on are called toxic.
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    gaps = np.diff(edges)
    errors = np.where(gaps > 0, errors, np.inf)
    best = np.argmax(np.where(errors == errors.min(), gaps, 0))
    return model._replace(even=max(1.0, float(edges[best] + edges[best + 1]) / 2))


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Learn ``labels.toxic`` from the texts of at most ``training_docs`` documents."""
    path = work_dir(docs.sparkSession, "toxicity")
    training_texts(docs, labels, "toxic", training_docs).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATING)) == 0
    return calibrate(Model(*lexicon(rows.where(~calibrating).select("text", "label"))), rows.where(calibrating))


def _odds(segments: list[tuple[int, int, float]], words: int, model: Model) -> float:
    return 1 / (1 + math.exp(min(500.0, model.even - evidence(segments, words, model))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score, passages)`` for each row's whole text.

    ``passages`` are the significant ones: first and last byte of the UTF-8
    text, from 0, and their score.  Null and empty texts have none."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for words, segments, starts, stops in _scan(batch.column("text"), model):
                scores.append(_odds(segments, words, model))
                passages.append([{"first": int(starts[a]), "last": int(stops[b]) - 1, "score": s}
                                 for a, b, s in segments if evidence([(a, b, s)], words, model) > SIGNIFICANT])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                   "passages": pa.array(passages, passage_type)})

    passage_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, passages array<struct<first: long, last: long, score: double>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``(doc_id, held_out, score, predicted, passages)`` of every document.

    No held-out document is learned from, and texts are all that counts.
    Without labels of both kinds no word is toxic, and all scores are low."""
    model = train(docs, labels, training_docs)
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def keep_clean(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The rows of ``docs``, all columns, that aren't predicted to be toxic."""
    model = train(docs, labels, training_docs)
    return hashed_text.keep_rows(docs, lambda texts: np.array(
        [_odds(segments, words, model) < 0.5 for words, segments, _, _ in _scan(texts, model)], bool))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``."""
    return score_toxicity(spark.read.parquet(table(data_dir, "documents")), spark.read.parquet(table(data_dir, "labels")))
