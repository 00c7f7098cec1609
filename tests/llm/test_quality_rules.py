"""Document statistics against a plain count, and the trees' verdict on held-out rows.

All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from rillet.llm import boosted_trees, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_match_a_plain_count(monkeypatch):
    monkeypatch.setattr(quality_rules, "PIECE", 50)
    random = np.random.default_rng(1)
    texts = [None, "", " \n\t", "one", "# | <b>\n# | <b>\n", "Öl\x1cß  ü\x0b\x0cé", "a " * 9, "same line\n same line\nsame line\n"]
    texts += [" ".join(random.choice(list("abc\n&"), int(random.integers(1, 60)))) for _ in range(200)]
    for text in texts:
        assert quality_rules.statistics(text and text.encode())[0] == plain_counts(text), text


def test_verdict_on_held_out_rows(spark):
    random = np.random.default_rng(3)
    words = ["river", "stone", "cloud", "green", "seven", "paper", "light", "under", "house", "music", "salt", "wind"]
    rows = [(i, " ".join(w.upper() if i % 4 == 0 else w for w in random.choice(words, 60)), i % 4 > 0) for i in range(600)]
    rows += [(600, None, True), (601, "", False), (602, "too short", True), (603, rows[1][1], None), (603, rows[1][1], None)]
    docs = spark.createDataFrame([(i, t, 1.5, True) for i, t, _ in rows], "doc_id long, text string, score double, kept boolean")
    labels = spark.createDataFrame([(i, None if good is None else int(good)) for i, _, good in rows], "doc_id long, quality int")
    found = quality_rules.judge(docs.repartition(3), labels).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    by_id = {r["doc_id"]: r for r in found}
    assert np.mean([by_id[i]["kept"] == good for i, _, good in rows[:600]]) > 0.98
    assert all(by_id[i]["base_failed"] and not by_id[i]["kept"] for i in (600, 601, 602)) and by_id[603]["kept"]
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
    # Without labels every document has even odds.
    assert {r["score"] for r in quality_rules.judge(docs, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("side", [1, -1])
def test_one_sided_features_only_push_one_way(side):
    random = np.random.default_rng(7)
    rows = random.random((800, 3))
    # The first feature helps up to its middle, then harms.
    labels = (np.abs(rows[:, 0] - 0.5) + 0.3 * rows[:, 1] < random.random(800) * 0.7).astype(float)
    trees = boosted_trees.fit(rows, labels, {0: side})
    at = np.repeat(random.random((50, 3)), 101, axis=0)
    at[:, 0] = np.tile(np.linspace(0, 1, 101), 50)
    steps = np.diff(boosted_trees.log_odds(trees, at).reshape(50, 101), axis=1)
    assert (side * steps >= -1e-12).all() and (side * steps > 1e-6).any()
    free = boosted_trees.fit(rows, labels, {})
    assert (side * np.diff(boosted_trees.log_odds(free, at).reshape(50, 101), axis=1) < -1e-6).any()
