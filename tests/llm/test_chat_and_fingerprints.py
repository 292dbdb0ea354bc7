"""All chat turns are made up for the tests."""

import random

from ticklake.llm import phrase_fingerprint as prints
from ticklake.llm.chat_snapshots import render_maximal

SCHEMA = "conv_id long, turn int, role string, text string"


def test_only_maximal_conversations_stay(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 2), (5, 4), (4, 4), (6, 3)) for t in range(n)]
    rows += [(7, 0, "user", "hi"), (7, 1, "assistant", "other"), (8, 0, "assistant", "hi"), (None, 0, "user", "lost"), (8, 0, "assistant", "hi")]
    out = {r.conv_id: (r.n_turns, r.text) for r in render_maximal(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {
        4: (4, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n<|unknown|>\n\n"),
        7: (2, "<|user|>\nhi\n<|assistant|>\nother\n"),
        8: (1, "<|assistant|>\nhi\n"),
    }
    assert render_maximal(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprints_tell_shared_passages_from_other_texts():
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400))
    a, b = text(), text()
    near = lambda x, y: prints.likeness(prints.fingerprint(x), prints.fingerprint(y))
    assert near(a, a) == 1 and near("", "") == 1 and near("", a) == 0
    assert near(a, b) < 0.05
    assert near(a, "moved by some letters " + a) > 0.8
    assert 0.2 < near(a, a[: len(a) // 2] + b[: len(b) // 2]) < 0.5
    for odd in ("x", "xy", "xyz", "a" * 100_000, "ab" * 5000, "\U0001f600", "\x00"):
        assert prints.fingerprint(odd) == prints.fingerprint(odd) != ""


def test_likeness_column_equals_the_plain_one(spark):
    texts = ["", None, "some words here and there", "some words here and everywhere", "x" * 50]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)], "id int, a string, b string")
    rows = prints.with_fingerprint(prints.with_fingerprint(rows, "a", "fa"), "b", "fb")
    for r in prints.with_likeness(rows, "fa", "fb", "near").collect():
        assert r.near == prints.likeness(r.fa, r.fb)
