"""The manifest against a plain tree built row by row."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ticklake.llm import merkle_manifest as merkle

FIELDS = ("doc_id", "lang", "text")
SCHEMA = "doc_id long, lang string, text string, tree string, rank int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(nodes):
    """Root of a list of digests, and each one's siblings from the lowest level up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    proofs[m].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    by_lang = lambda r: (r[1] is not None, (r[1] or "").encode())
    ordered = sorted(rows, key=lambda r: (*by_lang(r), r[0] is not None, r[0] or 0, leaf_of(r)))
    groups = [list(g) for _, g in groupby(ordered, key=by_lang)]
    trees = [plain_tree([leaf_of(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    return sorted(
        (repr(r[0]), leaf_of(r), subroot, root, [*proof, *top])
        for g, (subroot, proofs), top in zip(groups, trees, above) for r, proof in zip(g, proofs)
    )


def built(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    return merkle.manifest(docs, FIELDS, "lang", "doc_id", keep=("doc_id",))


ODD = [(5, None, "no language"), (1, "en", None), (2, "en", ""), (2, "en", ""), (None, "en", "no id"), (9, "é", "x" * 100_000), (7, "z", "1:a")]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [(i * 7 % 4609, "en", str(i)) for i in range(4609)] + [(i, "de", "d") for i in range(8)] + ODD, [(i, f"l{i}", "") for i in range(600)]])
def test_manifest_equals_a_plain_tree(spark, rows):
    out = sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in built(spark, rows).collect())
    assert out == plain_manifest(rows)


def test_a_proof_holds_for_its_row_only(spark):
    docs = built(spark, [(i, "en" if i % 3 else "de", f"text {i}") for i in range(700)])
    other = F.sha2(F.concat("leaf", F.lit("changed")), 256)
    right, wrong = merkle.folded_root(F.col("leaf"), F.col("proof")), merkle.folded_root(other, F.col("proof"))
    assert docs.select((right == F.col("root")) & (wrong != F.col("root"))).distinct().collect() == [(True,)]


def test_an_empty_table_has_no_rows(spark):
    assert built(spark, []).count() == 0
