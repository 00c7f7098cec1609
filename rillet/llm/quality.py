"""A text classifier of hashed subword embeddings.

Every word, every pair of words in a row, and every run of 3 to 5 characters that
doesn't cross a word has a hashed vector.  Pairs of equal words share one, so that
repetition is learned once for all words.  A document is the mean of
its vectors, and a softmax layer turns that into class odds.  Vectors and layer
are learned together by stochastic gradient descent, in rounds: tasks train
copies of the model on their share of the documents, and the copies are averaged.

For scoring, each hashed vector is multiplied with the layer once, which leaves
one number for each hash, and a document's log-odds are the mean of its numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import hashed_text
from rillet.llm.training_rows import held_out, training_texts
from rillet.plans import table
from rillet.session import work_dir

HASH_BITS = 16
DIMENSIONS = 8
TRAINING_DOCS = 4000
ROUNDS = 4
COPIES = 4
#: Documents that a copy sees in a round; it begins anew when it has seen all of its own.
STEPS = 1500
RATE = 2.0
#: A hashed vector gets a small part of a document's gradient, so it takes larger steps.
VECTOR_STEP = 20.0
LAYER_STEP = 0.1
GOOD = 0.3

_REPEATED = 0


class Model(NamedTuple):
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def features(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all that has a vector, and the number of the text it is in: words,
    then pairs, then runs of each length, so that only one kind is held at a time."""
    starts, stops = hashed_text.word_spans(data)
    words, = hashed_text.span_hashes(data, starts, stops)
    text_of_word = np.searchsorted(ends, starts, "right").astype(np.int32)
    del starts, stops
    yield (words >> np.uint64(64 - HASH_BITS)).astype(np.int32) + 1, text_of_word
    paired = text_of_word[1:] == text_of_word[:-1]
    one, other = words[:-1][paired], words[1:][paired]
    del words
    pairs = (hashed_text.mixed(one * np.uint64(31) + other) >> np.uint64(64 - HASH_BITS)).astype(np.int32) + 1
    pairs[one == other] = _REPEATED
    del one, other
    yield pairs, text_of_word[:-1][paired]
    del text_of_word, paired, pairs

    text_of_byte = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
    solid = ~hashed_text.is_blank(data)
    # Whether all but the ends of a run are in one word.
    inside = np.ones(max(0, len(data) - 1), bool)
    run = data.astype(np.uint32)
    for length in range(2, 6):
        if len(data) < length:
            break
        run = run[:-1] * np.uint32(0x01000193) + data[length - 1:] + np.uint32(7)
        if length > 2:
            inside = inside[:-1] & solid[length - 2:-1]
            yield (((run[inside] * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)).astype(np.int32) + 1,
                   text_of_byte[:len(run)][inside])


def _training_table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct hashes and their shares."""
    for batch in batches:
        at = 0
        for data, ends in hashed_text.slices(batch.column("text")):
            hashes, texts = map(np.concatenate, zip(*features(data, ends)))
            found, counts = np.unique((texts.astype(np.int64) << 32) + hashes, return_counts=True)
            text = found >> 32
            shares = (counts / np.bincount(text, counts, len(ends))[text]).astype(np.float32)
            cuts = np.searchsorted(text, np.arange(len(ends) + 1)).astype(np.int32)
            some = batch.slice(at, len(ends))
            yield pa.record_batch({
                "doc_id": some.column("doc_id"), "label": some.column("label"),
                "hashes": pa.ListArray.from_arrays(cuts, (found & 0xFFFFFFFF).astype(np.int32)),
                "shares": pa.ListArray.from_arrays(cuts, shares)})
            at += len(ends)


def descend(model: Model, rows: pd.DataFrame, rate: float) -> Model:
    """Stochastic gradient descent, one step for each row."""
    vectors, layer, bias = (x.copy() for x in model)
    for hashes, shares, label in zip(rows["hashes"], rows["shares"], rows["label"]):
        mean = shares @ vectors[hashes]
        odds = mean @ layer + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        back = layer @ error
        layer -= LAYER_STEP * rate * np.outer(mean, error)
        bias -= LAYER_STEP * rate * error / 10
        vectors[hashes] -= (VECTOR_STEP * rate * shares)[:, None] * back
    return Model(vectors, layer, bias)


def train(texts: DataFrame) -> Model:
    """Learn from ``(doc_id, text, label)``, labels 0 and 1.

    The table must be of bounded size (see ``training_texts``).  Without rows
    the model gives every text even odds."""
    path = work_dir(texts.sparkSession, "quality")
    texts.mapInArrow(_training_table, "doc_id long, label int, hashes array<int>, shares array<float>") \
        .write.parquet(path)
    rows = texts.sparkSession.read.parquet(path).withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)))
    random = np.random.default_rng(0).random((2 ** HASH_BITS + 1, DIMENSIONS))
    model = Model(((random - 0.5) / DIMENSIONS).astype(np.float32), np.zeros((DIMENSIONS, 2), np.float32),
                  np.zeros(2, np.float32))

    def trainer(model: Model, rate: float):
        def one_copy(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "label"])
            order = np.random.default_rng(0).permutation(len(rows))
            after = descend(model, rows.iloc[np.resize(order, STEPS)], rate)
            return pd.DataFrame([[x.astype(np.float32).tobytes() for x in after]])
        return one_copy

    for done in range(ROUNDS):
        copies = rows.groupBy("copy").applyInPandas(
            trainer(model, RATE * (1 - done / ROUNDS)), "vectors binary, layer binary, bias binary").collect()
        if copies:
            model = Model(*(np.mean([np.frombuffer(c[i], np.float32) for c in copies], axis=0).reshape(x.shape)
                            for i, x in enumerate(model)))
    return model


def scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives each text of an array its odds of label 1, as ``score``."""
    numbers = (model.vectors @ (model.layer[:, 1] - model.layer[:, 0])).astype(np.float64)
    bias = float(model.bias[1] - model.bias[0])

    def scores(texts: pa.Array) -> np.ndarray:
        odds = [np.zeros(0)]
        for data, ends in hashed_text.slices(texts):
            total, count = np.zeros(len(ends)), np.zeros(len(ends), np.int64)
            for hashes, text in features(data, ends):
                np.add.at(total, text, numbers[hashes])
                count += np.bincount(text, minlength=len(ends))
            odds.append(total / np.maximum(1, count))
        return 1 / (1 + np.exp(-np.concatenate(odds) - bias))

    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: the odds of label 1 for each row's whole text.

    Null and empty texts have no vectors and get the odds of the bias."""
    scores = scorer(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores(batch.column("text"))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    The model learns ``labels.quality`` from at most ``training_docs``
    documents, none of them held out, and sees nothing but texts."""
    model = train(training_texts(docs, labels, "quality", training_docs))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The rows of ``docs``, all columns, that aren't predicted to be of bad quality."""
    scores = scorer(train(training_texts(docs, labels, "quality", training_docs)))
    return hashed_text.keep_rows(docs, lambda texts: scores(texts) >= GOOD)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    return score_quality(spark.read.parquet(table(data_dir, "documents")), spark.read.parquet(table(data_dir, "labels")))
