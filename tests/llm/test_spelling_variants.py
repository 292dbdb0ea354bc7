"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ticklake.llm import spelling_variants as spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(tuple(r) for r in spelling.variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect())


@pytest.mark.parametrize("tile", [spelling.TILE_WORDS, 7])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([3, 4, 8, 8, 40, 90]) for _ in range(700)}
    counts |= {"x" * 3000: 5, "x" * 2999: 10, "x" * 1500 + "y" + "x" * 1499: 4, "lonely": 3}
    assert found(spark, counts) == plain_variants(counts)


def test_words_of_odd_texts(spark):
    texts = ["House hOuse house", "HÄUSER häuser HÄUSER a-b-house", None, "", "house9housed housed housed", "abcd " * 9, "×÷×÷× ×÷×÷× ×÷×÷×"]
    lowered = [re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 5)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert sorted(map(tuple, spelling.document_variants(docs).collect())) == plain_variants({w: n for w, n in counts.items() if n >= 3})
    assert spelling.document_variants(docs.limit(0)).count() == 0
