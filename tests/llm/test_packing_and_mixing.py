import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ticklake.llm import mixing, packing
from ticklake.llm.running import with_running_start
from ticklake.llm.tokens import Encoder, encoder, vocabulary_path

PIECES = ["a", "don't", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "!", "é", "\U0001f600", "12", "<|endoftext|>", "Word", "​"]


@cache
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=16).map("".join))
def test_ids_equal_the_tokenizer_on_the_whole_text(text):
    ids = tokenizer().encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == ids


def test_a_word_is_remembered_without_its_punctuation():
    fresh = Encoder(vocabulary_path())
    fresh.encode("one word.")
    assert " word" in fresh


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 9), min_size=1))
def test_plans_use_every_piece_once_and_waste_little(counts):
    plan = packing.plan_sequences(counts, 50)
    used = Counter()
    for repeats, filling in plan:
        assert sum(filling) <= 50
        used.update({n: 0 for n in filling})
        for n in filling:
            used[n] += repeats
    assert used == Counter(counts)
    least = -(-sum(n * c for n, c in counts.items()) // 50)
    assert sum(r for r, _ in plan) <= max(1.5 * least + 1, sum(c for n, c in counts.items() if n > 25) + least)


def test_two_pieces_replace_one_that_leaves_a_gap():
    # 6 + 3 leaves 1 free; 2 + 2 in place of the 3 fill it.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_packed_pieces_rebuild_the_documents(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, "some text"), (2, None), (3, ""), (4, long), (5, "same"), (5, "same"), (None, "no id")] + [(i, "x " * i) for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = packing.pack_documents(docs, capacity=64).collect()
    pieces = defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
    for doc_id, text in rows:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for r in pieces[doc_id]:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        assert sum(r.length for r in pieces[doc_id]) == len(ids) * rows.count((doc_id, text))
        assert len(ids) > 64 or all(r.piece == 0 for r in pieces[doc_id])
    places = defaultdict(list)
    for r in out:
        places[r.sequence_id].append((r.offset, r.length))
    for filled in places.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_running_start_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr("ticklake.llm.running.SHARD_ROWS", 7)
    rows = spark.range(100).selectExpr("id", "CASE WHEN id % 3 > 0 THEN 'hot' END AS g", "id % 5 AS size")
    out = with_running_start(rows, "g", ["id"], rows["size"], "start").collect()
    for group in ("hot", None):
        at = 0
        for r in sorted((r for r in out if r.g == group), key=lambda r: (r.start, r.size)):
            assert r.start == at
            at += r.size


def one_by_one(targets, blocks):
    quotas = [0] * len(targets)
    for _ in range(blocks):
        quotas[max(range(len(targets)), key=lambda i: (targets[i] / (2 * quotas[i] + 1), -i))] += 1
    return quotas


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=12), st.integers(0, 300))
def test_quotas_equal_dealing_out_every_block(targets, blocks):
    assert mixing.apportion(targets, blocks) == one_by_one(targets, blocks)


def test_targets_share_the_excess():
    assert mixing.share_targets([100, 1000, 1000], [5, 2, 1], 1500, 2) == pytest.approx([200, 1300 * 2 / 3, 1300 / 3])
    assert mixing.share_targets([], [], 0, 2) == []
    assert mixing.share_targets([0, 10], [5, 2], 15, 2) == pytest.approx([0, 15])


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, f"s{i % 3}" if i % 4 else None, "w " * (i % 50)) for i in range(400)] + [(900, "s1", None), (901, "s2", ""), (7, "s1", "w " * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    runs = [sorted(map(tuple, mixing.mix(d).collect()), key=str) for d in (docs, docs.repartition(5, "doc_id"))]
    assert runs[0] == runs[1]
    by_source = defaultdict(list)
    for r in mixing.mix(docs).collect():
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    for found in by_source.values():
        assert abs(sum(r.taken for r in found) - found[0].target) <= mixing.BLOCK_WORDS
    texts = [len((r.text or "").split()) for r in mixing.taken_texts(mixing.mix(docs)).collect()]
    assert sum(texts) == sum(r.taken for found in by_source.values() for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2, 1.2])
def test_many_sources_get_the_plan_of_few(spark, monkeypatch, most):
    sizes = [0, 5000, 5000, *(k * k % 977 for k in range(1, 90)), 640, 640, 640]
    rows = [(f"s{k:03}" if k else None, n, k * 700) for k, n in enumerate(sizes)]
    totals = spark.createDataFrame(rows, "_source string, n long, rows long")
    few = mixing._plan_few(totals.collect(), (5, 2, 1), 1.5, most)
    many = sorted(mixing._plan_many(totals.repartition(7), (5, 2, 1), 1.5, most).collect(), key=lambda r: r["_k"])
    assert [r[:3] + r[4:] for r in few] == [tuple(r)[:3] + tuple(r)[4:] for r in many]
    assert [r["target"] for r in many] == pytest.approx([r[3] for r in few])

    docs = spark.createDataFrame([(k, f"s{k % 5}" if k % 5 else None, "w " * (k % 40)) for k in range(400)], "doc_id long, source string, text string")
    taken = lambda: sorted((r.doc_id, r.taken) for r in mixing.mix(docs, most=most).collect())
    expected = taken()
    monkeypatch.setattr(mixing, "DRIVER_SOURCES", 2)
    assert taken() == expected
