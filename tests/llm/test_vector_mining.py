"""Hard negatives, whitening and approximate search against brute force.

All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import hard_negatives, permutation_index, vectors as shards, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, score double, rank int"


def made_up_vectors(count: int, length: int = 12) -> list[tuple]:
    """Clusters whose members now and then carry the label of another."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, length))
    rows = []
    for i in range(count):
        cluster = int(random.integers(6))
        vector = centres[cluster] + random.normal(size=length) * random.choice([0.05, 0.8])
        rows.append((i, vector.tolist(), cluster if i % 5 else (cluster + 1) % 6))
    return rows


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rows = made_up_vectors(500)
    rows += [(500 + i, rows[20][1], i % 3) for i in range(30)]
    return rows + [(600, None, 1), (601, [None] * 12, 1), (602, [float("nan")] * 12, 1), (603, [0.0] * 12, 1),
                   (604, [1.0, 2.0], 1), (605, rows[0][1], None), (None, rows[0][1], 1), (620, [], 1)]


@pytest.fixture(scope="module")
def table(spark, odd_rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 0.5, 1) for r in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_hard_negatives_match_brute_force(table, empty, odd_rows, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 150)
    rows = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label in odd_rows
            if i is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    want = []
    for anchor, vector, label in rows:
        if anchor % 20:
            continue
        scores = sorted((-int(vector @ v), i, own) for i, v, own in rows if i != anchor and len(v) == len(vector))
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            want += [(anchor, i, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(hard, 1)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 100
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 20 == 0).count() == 0


def test_intervals_hold_every_product():
    random = np.random.default_rng(2)
    rows = np.vstack([random.normal(size=(400, 10)) * 300, np.zeros((1, 10)), np.eye(10)])
    codes = hard_negatives.encode(rows)
    for query in [*rows[:20], np.zeros(10), np.ones(10)]:
        least, most = hard_negatives.intervals(codes, query)
        assert (least <= rows @ query).all() and (rows @ query <= most).all()


def test_intervals_rule_out_far_vectors():
    rows = np.array([v for _, v, _ in made_up_vectors(500, 64)])
    least, most = hard_negatives.intervals(hard_negatives.encode(rows), rows[0])
    assert (most < np.partition(least, -5)[-5]).mean() > 0.5


def test_whitening_matches_numpy(table, empty, odd_rows):
    rows = [(i, np.floor(np.array(v) * 256)) for i, v, _ in odd_rows
            if i is not None and v and None not in v and np.isfinite(v).all()]
    found = whitening.whiten(table).collect()
    by_id: dict = {}
    for r in found:
        by_id.setdefault(r["vec_id"], {})[r["component"]] = r
    assert set(by_id) == {i for i, _ in rows}
    # A lone vector of its length has no variance.
    assert [r["whitened"] for r in by_id[604].values()] == [None, None]
    rows = [(i, v) for i, v in rows if len(v) == 12]
    fitted = np.unique([v for _, v in rows], axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    for component in range(1, 5):
        whitened = np.array([by_id[i][component]["whitened"] for i, _ in rows])
        want = np.array([v - sums / n for _, v in rows]) @ directions[:, -component] / np.sqrt(variances[-component])
        assert np.allclose(whitened, want) or np.allclose(whitened, -want)
    for i, v in rows:
        assert by_id[i][1]["deviation"] == ((n * v - sums) ** 2).sum() and by_id[i][1]["n"] == n
        assert by_id[i][2]["explained"] == pytest.approx(variances[-2] / variances.sum())
        assert by_id[i][1]["identity_error"] < 1e-9
    assert whitening.whiten(empty).count() == 0


def test_lines_are_gapless(spark, scratch):
    rows = whitening.with_line(spark.range(1000).where("id % 7 <> 3").repartition(5), f"{scratch}/rows").collect()
    assert sorted(r["line"] for r in rows) == list(range(len(rows))) and len({r["id"] for r in rows}) == len(rows)


def test_approximate_search_of_thousands(spark):
    rows = made_up_vectors(6000, 32)
    found = permutation_index.approximate_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
                                                F.col("vec_id") % 100 == 0).collect()
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosines = units[::100] @ units.T
    cosines[np.arange(60), np.arange(0, 6000, 100)] = -2
    want = {(100 * q, int(i)) for q, best in enumerate(np.argsort(-cosines, axis=1)[:, :5]) for i in best}
    assert len(found) == len(want) and len({(r["query_id"], r["vec_id"]) for r in found} & want) >= 0.9 * len(want)
