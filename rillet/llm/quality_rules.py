"""Keep or reject documents by statistics of their text.

Fixed rules reject texts that are very short or largely repeat themselves.  What
passes them is judged by boosted trees over the same statistics and a few more,
learned from labelled documents.  Symbols, repeated lines and repeated passages
can only count against a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.llm import boosted_trees
from rillet.llm.training_rows import training_texts
from rillet.plans import table

TRAINING_DOCS = 4000
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
#: Documents with at least these odds of good quality are kept.
GOOD = 0.3

#: Long texts are split into words piece by piece, of about this many bytes.
PIECE = 4 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _places(bytes_: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(bytes_))


_BLANKS, _SYMBOLS = _places(b" \t\n\v\f\r"), _places(b"#*$%&|<>")
_CAPITALS, _DIGITS = _places(bytes(range(65, 91))), _places(b"0123456789")
_STOPS, _MARKS = _places(b".,;:?"), _places(b"!\"'()+-/=@[\\]^_`{}~")
#: Bytes that begin a character in UTF-8.
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "stops", "marks",
            "distinct_words", "line_words"]
ONLY_AGAINST = {FEATURES.index(f): -1 for f in ("symbols", "repeated_lines", "repeated_words")}


def _words(text: bytes) -> np.ndarray:
    """A hash of each word, in order; equal words have equal hashes within a process."""
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        blank = _BLANK.search(text, at + PIECE)
        end = blank.start() if blank else len(text)
        words = text[at:end].split()
        found.append(np.fromiter(map(hash, words), np.int64, len(words)))
        at = end
    return np.concatenate(found)


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many words are in runs of ``window`` words that the text has twice or more."""
    if len(words) <= window:
        return 0
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:len(runs) + k].view(np.uint64)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: bytes | None) -> tuple[list[int], list[float]]:
    """The COUNTS and the FEATURES of one text in UTF-8; all are 0 without words."""
    text = text or b""
    words = _words(text)
    if not len(words):
        symbols = np.bincount(np.frombuffer(text, np.uint8), minlength=256)[_SYMBOLS].sum()
        return [0, 0, int(symbols), 0, 0], [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n, chars = len(words), int(seen[_CHARACTERS & ~_BLANKS].sum())
    counts = [n, chars, int(seen[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)]
    return counts, [np.log1p(n), chars / n, counts[2] / chars, counts[3] / len(lines), counts[4] / n,
                    *(seen[kind].sum() / chars for kind in (_CAPITALS, _DIGITS, _STOPS, _MARKS)),
                    len(np.unique(words)) / np.sqrt(n), n / len(lines)]


def _measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and FEATURES of each text, a line each."""
    found = [statistics(text.as_py()) for text in texts.cast(pa.large_binary())]
    return (np.array([f[0] for f in found], np.int64).reshape(-1, len(COUNTS)),
            np.array([f[1] for f in found], float).reshape(-1, len(FEATURES)))


def learn(texts: DataFrame) -> boosted_trees.Trees:
    """Trees that tell good from bad quality, from ``(doc_id, text, label)``.

    The table must be of bounded size (see ``training_texts``).  Texts that the
    fixed rules reject are left out: the trees never judge such."""
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column("text"))
            judged = ~_fails(counts)
            yield pa.record_batch({"doc_id": batch.column("doc_id").filter(pa.array(judged)),
                                   "label": batch.column("label").filter(pa.array(judged)),
                                   "features": pa.array(list(features[judged]), pa.list_(pa.float64()))})

    rows = texts.select("doc_id", "text", "label").mapInArrow(measured, "doc_id long, label int, features array<double>")
    rows = sorted(map(tuple, rows.collect()))
    return boosted_trees.fit(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float),
                             ONLY_AGAINST)


def _fails(counts: np.ndarray) -> np.ndarray:
    words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)


def judge(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, score)`` for each row of ``docs``.

    ``word_chars`` counts the characters of all words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines that equal an earlier one, and
    ``n_repeat_words`` the words in runs of 8 that the text has more than once.
    ``base_failed`` holds for texts of fewer than 20 words, or with more than 30
    in 100 in such runs.  ``score`` is the odds of good quality by the trees; the
    others are ``kept`` if it reaches GOOD.

    The trees learn ``labels.quality`` from at most ``training_docs`` documents,
    none of them held out, and see nothing but texts.  Null, empty and blank
    texts have no words and fail.  Rows that repeat are judged each.  An empty
    table gives no rows; other columns are not read.  A text takes some 60 bytes
    of a task's memory for each word, and three times its own size."""
    trees = learn(training_texts(docs, labels, "quality", training_docs))

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column("text"))
            score, failed = 1 / (1 + np.exp(-boosted_trees.log_odds(trees, features))), _fails(counts)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **dict(zip(COUNTS, counts.T)),
                                   "base_failed": failed, "kept": ~failed & (score >= GOOD), "score": score})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        judged, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, score double")


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of all ``documents``."""
    return judge(spark.read.parquet(table(data_dir, "documents")), spark.read.parquet(table(data_dir, "labels")))
