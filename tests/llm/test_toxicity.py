"""The grammar on made-up clauses, and held-out accuracy."""

from ticklake.llm import toxicity
from ticklake.llm.jobs import toxicity_job
from ticklake.llm.toxicity import AIMED, DENIED, INSULT, MATCHES, REPORTED, THREAT


def kinds(text):
    found = toxicity.matches(text, toxicity.Marks({"grob": 2.0, "grobni": 3.0}))
    return {kind: weight for kind, weight in zip(MATCHES, found) if weight}


def test_clauses():
    assert kinds("What a grob!") == {INSULT: 2.0}
    assert kinds("You grobs, Grobnick") == {AIMED: 2.0, INSULT: 3.0}
    assert kinds("They will hurt you.") == {THREAT: 1.0}
    assert kinds("You are not a grob. Never hurt him") == {DENIED: 3.0}
    assert kinds("He said you grob\nno grob") == {REPORTED: 2.0, DENIED: 2.0}
    assert kinds("Fire can hurt. You said no; agrob gro") == kinds("") == {}


def test_held_out_documents(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    scored = toxicity_job(spark, data_dir).where("held_out").join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    rows = scored.select("toxic", "predicted").collect()
    right = lambda toxic: [r.predicted == toxic for r in rows if r.toxic == toxic]
    assert sum(right(1)) >= 0.75 * len(right(1)) > 50  # few texts in other languages teach their insults
    assert sum(right(0)) >= 0.98 * len(right(0))


def test_odd_rows(spark):
    texts = [(1, "you grob. " * 20), (2, None), (2, ""), (None, "x" * 300_000), (3, "fine words"), (4, "fine words")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'clash' AS matches", "1 AS score")
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (4, None), (9, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score(docs, toxicity.fit(docs, known)).collect()
        assert sorted((repr(r.doc_id) for r in scored)) == sorted(repr(i) for i, _ in texts)
        assert all(0 <= r.score < 0.5 for r in scored)
    assert toxicity.score(docs.limit(0), toxicity.Model({})).count() == 0
