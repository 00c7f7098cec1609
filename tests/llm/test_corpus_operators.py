"""Corpus operators on small tables, against brute force or exact round trips.

All texts and vectors are made up for the tests."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import (exact_search, hashed_text, licenses, mixing, packing, permutation_index, quality, sharding,
                        shingle_join, token_files, tokens, toxicity)

WORDS = ["river", "stone", "cloud", "green", "seven", "paper", "light", "under", "house", "music", "salt", "wind"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component long"


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = sentence(1, 80)
    return {0: base, 1: base.upper(), 2: base + " end", 3: sentence(2, 80), 4: None, 5: "", 6: " \n\t ", 7: "one",
            8: "ONE", 9: "one two", 10: sentence(3, 9000), 11: "ein Öl, <|endoftext|> ß\x1c x",
            **{i: sentence(i, 5 + i) for i in range(12, 40)}}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, 0, 0.5, 1) for i, t in texts.items()],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(text: str | None) -> np.ndarray:
    found = tokens._tokenizer(tokens.read_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, tokens.END_ID], np.uint32)


def test_token_files_round_trip(spark, docs, empty, texts, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", tokens.read_tokenizer(), files=3)
    start = 0
    for row in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        want = library_ids(texts[row["doc_id"]])
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(want), want.tobytes())
        start += len(want)
    one, = token_files.read_token_files(spark, f"{scratch}/ids", [11]).collect()
    assert bytes(one["ids"]) == library_ids(texts[11]).tobytes()
    token_files.write_token_files(empty, f"{scratch}/none", tokens.read_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_words_with_accents_and_signs_are_encoded_once():
    tokenizer = tokens.read_tokenizer()
    tokens._known_pieces(tokenizer).clear()
    texts = ["Été", "été###", "ÉTÉ.", "naïve?! ÿÍß", "x<|endoftext|>", "it's", "e\u0301t"]
    ids, sizes = tokens.encode(pa.array(texts), tokenizer)
    assert ids.tolist() == [i for text in texts for i in library_ids(text).tolist()] and sizes.sum() == len(ids)
    known = tokens._known_pieces(tokenizer)
    assert "été" in known and not {"Été", "été###", "ÉTÉ."} & set(known)


def test_packing_places_every_piece_once(docs, empty, texts):
    rows = packing.pack_documents(docs.union(docs.where("doc_id = 3")), tokens.read_tokenizer()).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        ids = library_ids(texts[r["doc_id"]])[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes()) and len(ids) == r["length"]
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)
    assert packing.pack_documents(empty, tokens.read_tokenizer()).count() == 0


def test_sweep_is_best_fit_decreasing():
    random = np.random.default_rng(5)
    lengths = sorted(random.integers(1, 100, 400).tolist(), reverse=True)
    gaps: list[int] = []
    for n in lengths:
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - n)
    counts = {n: lengths.count(n) for n in set(lengths)}
    moves = sorted(packing.sweep(counts, {}, 100))
    filled: dict[int, int] = {}
    for at, (n, first, gap, seat, each, _) in enumerate(moves):
        last = moves[at + 1][1] if at + 1 < len(moves) and moves[at + 1][0] == n else counts[n]
        for piece in range(first, last):
            place = seat + (piece - first) // each
            filled[place] = filled.get(place, 0) + n
        assert gap == 100
    assert sorted(100 - f for f in filled.values()) == sorted(gaps)


def brute_force_groups(texts) -> dict[int, tuple[int, int]]:
    """The size of each text's set, and its group."""
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("slice_shingles", [shingle_join.SLICE_SHINGLES, 100])
def test_near_duplicates_match_brute_force(spark, docs, empty, texts, slice_shingles, monkeypatch):
    monkeypatch.setattr(shingle_join, "SLICE_SHINGLES", slice_shingles)
    base = sentence(77, 120).split()
    family = {100 + i: " ".join([*base[:3 * i], "changed", *base[3 * i + 1:]]) for i in range(30)}
    more = spark.createDataFrame([(i, t, None, None, 0, None, None) for i, t in family.items()], SCHEMA)
    known = {i: t for i, t in (texts | family).items() if i != 11}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           shingle_join.near_duplicates(docs.where("doc_id <> 11").union(more)).collect()}
    assert got == brute_force_groups(known)
    assert shingle_join.near_duplicates(empty).count() == 0


def test_only_possible_copies_are_looked_at_whole(spark, scratch):
    base = sentence(81, 200)
    docs = spark.createDataFrame([(0, base), (1, base + " end"), *((i, sentence(100 + i, 200)) for i in range(2, 12))],
                                 "doc_id long, text string")
    nodes = shingle_join.document_nodes(docs).select(
        "node", "n_shingles", "n_early", F.struct("doc_id", "text_hash").alias("first")).cache()
    copies = {r["node"] for r in nodes.where("first.doc_id < 2").collect()}
    sets = shingle_join._shared_sets(docs, nodes, 5, 75, scratch).collect()
    assert {r["node"] for r in spark.read.parquet(f"{scratch}/possible").collect()} == copies
    assert {r["node"]: len(r["shingles"]) for r in sets} == dict.fromkeys(copies, 196)


def test_shared_shingles_have_no_row_for_each_node_and_bucket(spark):
    base = sentence(82, 200)
    docs = spark.createDataFrame([(f"{base} {i}",) for i in range(60)], "text string").coalesce(1)
    found = shingle_join.shared_shingles(docs, 5, 8, True, 2).collect()
    assert 0 < len(found) <= 16
    assert len({n for r in found for n in np.frombuffer(r["nodes"], np.int64)}) == 60


def test_possible_copies_are_found_without_shuffling_all_texts(spark):
    docs = spark.createDataFrame([(i, sentence(i, 20)) for i in range(400)], "doc_id long, text string")
    wanted = docs.where("doc_id % 20 = 0")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = shingle_join._texts_among(docs, wanted.select(F.xxhash64("text").alias("text_hash")), 20)
        found = {r["text"] for r in texts.collect()}
        assert "SortMergeJoin" not in texts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r["text"] for r in wanted.collect()} <= found and len(found) < 100


def test_a_node_is_compared_with_the_nearest_of_a_group_that_differs_much(spark):
    sets = {i: [*range(60), *range(1000 * i, 1000 * i + 40)] for i in range(1, 13)}
    sets[99] = sets[7][:-2]
    rows = spark.createDataFrame([(i, len(s), [(2, x) for x in s]) for i, s in sets.items()],
                                 "node long, n_shingles long, shingles array<struct<found_in: long, shingle: long>>")
    prefixes = spark.createDataFrame([(x, i, len(s), x, len(s) - 1 - x, 1, 1) for i, s in sets.items() for x in range(10)],
                                     "shingle long, node long, n_shingles long, before int, after int, level int, shared int")
    known = spark.createDataFrame([(i, 1) for i in range(1, 13)], "node long, component long")
    bitmaps = shingle_join.set_bitmaps(rows).cache()
    found = [tuple(r) for turn in range(1, 6)
             for r in shingle_join._likely_partners(prefixes, known, bitmaps, 75, turn).collect()]
    assert set(found) == {(99, 7)}


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = sentence(61, 80), sentence(62, 80), sentence(63, 80)
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a + " end", "x"), (3, b, "x"), (3, c, "x"), (3, a, "x"),
            (3, c.upper(), "x"), (None, sentence(64, 80), "x"), (None, b, "x"), (4, "", "x"), (4, "", "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = [(r["doc_id"], (r["text"] or "").lower()) for r in shingle_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, a), (3, b), (3, c), (None, sentence(64, 80)), (4, ""), (5, "")], key=str)


def test_pipeline_stages_keep_columns_of_any_name(spark):
    names = ["doc_id", "source", "text", "_id", "_no_id", "copies", "row", "first", "hash", "repeat", "id", "text_hash"]
    docs = spark.createDataFrame([(i, f"s{i % 2}", sentence(i % 30, 50), *range(100 * i, 100 * i + 9)) for i in range(60)], names)
    before = set(map(tuple, docs.collect()))
    for stage, least in ((shingle_join.keep_one_of_each, 30), (mixing.mixed_documents, 60)):
        after = stage(docs)
        assert after.columns == names
        rows = list(map(tuple, after.collect()))
        assert set(rows) <= before and len(rows) >= least


def test_shards_are_stable_and_gapless(docs, empty):
    rows = sharding.shard_documents(docs, [1.0] * 6).collect()
    assert all(r["grown_shard"] in (r["shard"], 6) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, [1.0, 2.0]).count() == 0


def test_weights_scale_shards(spark):
    counts = (spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 3.0]).alias("s"))
              .groupBy("s").count().collect())
    assert abs({r["s"]: r["count"] for r in counts}[1] - 15_000) < 300


def test_mix_hits_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    largest = max(r["size"] for r in rows)
    by_target: dict = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (size, target), taken in by_target.items():
        assert target <= 2 * size + 1e-9 and abs(sum(taken) - target) <= largest
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(empty).count() == 0


def test_mix_draws_documents_without_an_id(spark):
    rows = [(None, sentence(i, 10), "few") for i in range(40)] + [(2**60 + 1, sentence(50, 10), "few")]
    rows += [(None, sentence(i, 10), "many") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"weights": (1, 8), "share": 0.5}
    mixed = mixing.mix(docs, **options).collect()
    assert {r["doc_id"] for r in mixed} == {None, 2**60 + 1}
    used = {r["source"]: r["count"] for r in mixing.mixed_documents(docs, **options).groupBy("source").count().collect()}
    for source in ("few", "many"):
        found = [r for r in mixed if r["source_key"] == f"1{source}"]
        assert 0 < found[0]["target"] < found[0]["source_size"]
        assert abs(sum(r["taken"] for r in found) - found[0]["target"]) <= 10
        assert used[source] == sum(r["copies"] for r in found)


def test_licenses(spark, empty):
    made_up = {1: "Licensed under CC BY-NC 4.0. All rights reserved.", 2: "the MIT License", 3: None,
               4: "GNU General Public License, version 3; cc by cc by", 5: "mit dem all"}
    rows = {r["doc_id"]: r for r in licenses.find_licenses(
        spark.createDataFrame(list(made_up.items()), "doc_id long, text string")).collect()}
    assert (rows[1]["labels"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == \
        ("cc-by,cc-by-nc-4.0,reserved", 2, 2, 7)
    assert rows[2]["labels"] == "mit" and rows[2]["base_labels"] == "" and rows[2]["first_word"] is None
    assert (rows[3]["n_words"], rows[3]["score"], rows[5]["labels"]) == (0, 0.0, "")
    assert (rows[4]["n_base"], rows[4]["labels"], rows[4]["last_word"]) == (3, "cc-by,gpl,gpl-3", 8)
    assert licenses.find_licenses(empty).count() == 0


def test_license_tags_and_short_names(spark):
    made_up = {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: BSD-3-Clause\nint x;": "bsd-3-clause",
               "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2", "It is licensed under MIT.": "mit", "We went with MIT people": "",
               "licensed under the terms of the MIT license": "mit", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa-4.0"}
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")).collect()
    assert {list(made_up)[r["doc_id"]]: r["labels"] for r in rows} == made_up


def test_license_names_joined_to_their_version(spark):
    made_up = {"It is GPLv3.": "gpl-3", "LGPLv2.1+": "lgpl-2.1", "agpl3": "agpl-3", "the GNU GPLv2": "gpl-2",
               "Apache 2.0": "apache-2.0", "Apache-2.0": "apache-2.0", "An Apache helicopter": "", "GPL": "gpl"}
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")).collect()
    assert {list(made_up)[r["doc_id"]]: r["labels"] for r in rows} == made_up


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(9)
    rows = [(i, random.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[20][1]) for i in range(40)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [0.0] * 8), (904, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable(vectors, zero: bool):
    rows = [(r[0], np.array(r[1], float)) for r in vectors.orderBy("vec_id").collect() if r[1] and None not in r[1]]
    return [(i, v) for i, v in rows if np.isfinite(v).all() and (zero or v.any())]


def test_exact_search_matches_brute_force(vectors):
    rows = usable(vectors, True)
    want = []
    for q, v in rows:
        if q % 20 == 0:
            near = sorted((-int(np.floor(1024 * v) @ np.floor(1024 * w)), i) for i, w in rows if i != q and len(w) == len(v))
            want += [(q, n, i, -s) for n, (s, i) in enumerate(near[:10], 1)]
    assert sorted(map(tuple, exact_search.exact_top_k(vectors, F.col("vec_id") % 20 == 0).collect())) == sorted(want)


def test_approximate_search_recall(vectors):
    rows = usable(vectors, False)
    got = {(r["query_id"], r["vec_id"]) for r in
           permutation_index.approximate_top_k(vectors, F.col("vec_id") % 20 == 0).collect()}
    want = set()
    for q, v in rows:
        if q % 20 == 0:
            near = sorted((-round(v @ w / np.linalg.norm(v) / np.linalg.norm(w), 12), i)
                          for i, w in rows if i != q and len(w) == len(v))
            want |= {(q, i) for _, i in near[:5]}
    assert len(got & want) >= 0.9 * len(want) and len(got) == len(want)


def test_classifiers_on_held_out_rows(spark, empty):
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words = random.choice(WORDS, 30).tolist()
        toxic, junk = i % 4 == 0, i % 5 == 0
        if toxic:
            words[10:10] = ["vilest", "wretch"]
        rows.append((i, " ".join(w + "$$$" if junk else w for w in words), int(toxic), int(not junk)))
    rows.append((600, None, None, None))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, toxic int, quality int")
    for found, at in ((toxicity.score_toxicity(docs, labels), 2), (quality.score_quality(docs, labels), 3)):
        found = {r["doc_id"]: r for r in found.collect()}
        assert len(found) == len(rows) and 0 <= found[600]["score"] <= 1
        held = [r for r in rows if found[r[0]]["held_out"] and r[1]]
        assert np.mean([found[r[0]]["predicted"] == r[at] for r in held]) >= 0.95
    assert quality.score_quality(empty, labels).count() == toxicity.score_toxicity(empty, labels).count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_scoring_quality_holds_one_kind_of_feature_at_a_time():
    size = 2 ** quality.HASH_BITS + 1
    scores = quality.scorer(quality.Model(np.ones((size, 8), np.float32), np.ones((8, 2), np.float32), np.zeros(2, np.float32)))
    texts = pa.array([" ".join(f"word{i * j % 977}" for j in range(250)) for i in range(1000)])
    scores(texts.slice(0, 1))
    tracemalloc.start()
    try:
        scores(texts)
        assert tracemalloc.get_traced_memory()[1] < 70 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_texts_are_hashed_in_little_memory():
    texts = pa.array([sentence(i, 400) for i in range(700)])
    size = sum(map(len, texts.to_pylist()))
    hashed_text._powers.cache_clear()
    tracemalloc.start()
    try:
        assert sum(sizes.sum() for _, sizes, _ in shingle_join._sets(texts.slice(0, 1), 5)) == 396
        assert sum(len(sizes) for _, sizes, _ in shingle_join._sets(texts, 5)) == 700
        kept, peak = tracemalloc.get_traced_memory()
        assert peak < 20 * size and kept < 2 * size
    finally:
        tracemalloc.stop()


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    word, starts = b"salt wind", np.array([0, 65_530, 131_063, 200_000])
    data = np.full(200_009, 0x78, np.uint8)
    for start in starts:
        data[start:start + len(word)] = np.frombuffer(word, np.uint8)
    whole, shorter = hashed_text.span_hashes(data, starts, starts + len(word), starts + 4)
    value = sum((c + 1) * 0x9E3779B97F4A7C15 ** i for i, c in enumerate(word)) + len(word)
    assert set(whole) == set(hashed_text.mixed(np.array([value % 2 ** 64], np.uint64)))
    assert len(set(shorter)) == 1 and shorter[0] != whole[0]


def test_maximal_segments():
    found = toxicity.maximal_segments(np.array([0, 2, 9]), np.array([2.0, 3.0, 1.0]), cost=1.0)
    assert found == [(0, 2, 4.0), (9, 9, 1.0)]


def test_repeated_toxic_words_score_each_time():
    hashes = toxicity.word_tokens(np.frombuffer(b"vilest salt ", np.uint8))[2][-1]
    order = np.argsort(hashes)
    model = toxicity.Model(hashes[order], np.array([3.0, 0.3])[order])
    texts = ["vilest " * 5, "salt " * 50, "salt", "", "Salt, river"]
    found = [sum(s for _, _, s in segments) for _, segments, _, _ in toxicity._scan(pa.array(texts), model)]
    assert found == pytest.approx([15.0, 0.3, 0.3, 0.0, 0.3])
