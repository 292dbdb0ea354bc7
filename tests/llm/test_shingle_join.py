import random
import re

import numpy as np
import pyarrow as pa

from ticklake.llm import shingle_join
from ticklake.llm.components import connected_components


def shingle_set(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def components_of(rows):
    """Component and set size by comparing every pair."""
    sets = {i: shingle_set(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(s), low[i]) for i, s in sets.items()}


def made_up_texts():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(60))
    texts = [None, "", " \n", "Four words are HERE", "four words are here", "four words are", "a b c d e", "A B C D E", "É b c d e", "é b c d e"]
    passage = " ".join(word() for _ in range(50))
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(20, 200))]
        texts.append(" ".join(base))
        for _ in range(5):  # chains of copies, around the threshold
            for _ in range(rng.randrange(1, 5)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
        texts.append(" ".join(base[:20]) + " " + passage)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_components_equal_comparing_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(docs).collect()}
    assert out == components_of(rows)


def test_blocks_larger_than_a_tile_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 3)
    rows = made_up_texts()[:90]
    out = {r.doc_id: r.component_id for r in shingle_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: c for i, (_, c) in components_of(rows).items()}


def test_a_set_that_only_a_later_pass_pairs_is_verified(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 2)
    rows = []
    for k in range(100):  # two longer versions of a text, each near to it but not to the other
        words = lambda part, n: " ".join(f"{part}{k}x{i}" for i in range(n))
        rows += [(3 * k, words("a", 104)), (3 * k + 1, words("a", 104) + " " + words("b", 32)), (3 * k + 2, words("a", 104) + " " + words("c", 32))]
    out = {r.doc_id: r.component_id for r in shingle_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: i - i % 3 for i, _ in rows}


def test_long_unrelated_texts_are_pruned():
    rng = np.random.default_rng(1)
    sets = [rng.integers(-(2**63), 2**63, n) for n in [5000] * 60 + [450] * 60 + [530] * 60]
    sets.append(np.concatenate([sets[0][:4500], sets[1][:500]]))
    counts = [np.bincount(s & (g - 1), minlength=g).astype("u1").tobytes() for s in sets for g in [shingle_join.group_count(len(s))]]
    every = np.arange(len(sets))
    pairs = shingle_join._near_pairs(counts, np.array([len(s) for s in sets]), every, every, 75)
    found = {(a, b) for i, j, bound in pairs for a, b in zip(*(v[k] for v, k in zip((i, j), np.nonzero(bound)))) if a != b}
    assert found == {(0, 180), (180, 0)}


def test_texts_with_a_common_passage_below_the_threshold_are_no_candidates():
    rng = np.random.default_rng(2)
    fresh = lambda n: rng.integers(-(2**63), 2**63, n)
    passage = fresh(270)
    sets = [np.concatenate([passage, fresh(110)]) for _ in range(60)]
    sets.append(np.concatenate([sets[0][:360], fresh(20)]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(61)), pa.array([s.tolist() for s in sets])], names=["key", "shingles"])
    points = pa.Table.from_batches(shingle_join._points([batch]))
    tile = points.append_column("side", pa.array([0] * 61)).append_column("rank", points["key"]).append_column("part", points["key"])
    pairs = shingle_join._search(75, quick=False)(tile)
    node = points["node"].to_pylist()
    assert {frozenset(p) for p in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())} == {frozenset((node[0], node[60]))}


def test_one_of_each_with_odd_rows(spark):
    rows = [(5, "one two three four five six", "x"), (3, "one two three four five six", None), (None, "lonely text", "y"), (9, None, "z"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = [(r.doc_id, r.component_id) for r in shingle_join.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(3, None), (9, "z"), (9, "z"), (None, "y")]
    assert shingle_join.one_of_each(docs.limit(0)).count() == 0


def test_connected_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
