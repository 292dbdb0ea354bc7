import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}),
    )


TEXTS = [
    None, "", " \t\n\x0b", "one", "one two", "one two three", "a b c a b c", "a a a a a", "a a a b a a a",
    "x\n\nx\n x\nx\n", "a b c d", "# $5 | <b>&amp;</b> 100%", "\U0001f600 naïve \U0001f600 naïve \U0001f600 naïve",
    "\x0b\x0c\rword\r\nword\r\n", "the same line again\nthe same line again\nother",
]


def test_counts_equal_a_plain_recount(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    out = quality_rules.measure(spark.createDataFrame(rows, "id long, text string")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text), r.text


def test_short_repeated_and_blank_texts_fail_and_prose_is_kept(spark):
    prose = " ".join(f"the word{i} of thing{i * 7} and item{i * 3}" for i in range(20))
    rows = [(1, prose), (2, "the cat sat"), (3, "spam and spam " * 60), (4, None), (5, ""), (6, "#$% " + "*** x1 " * 5 + " ".join(f"w{i}%%%" for i in range(80)))]
    kept = {r.id: (r.base_failed, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert kept == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False), 5: (True, False), 6: (False, False)}


def test_stop_words_count_in_any_case(spark):
    text = " ".join(["De Los DEL Für", *(f"palabra{i}" for i in range(46))])
    out = quality_rules.judge(spark.createDataFrame([(text,)], "text string")).first()
    assert (out.n_words, out.stop_word_ratio, out.kept) == (50, 0.08, True)


def test_clashing_columns_empty_tables_and_repeated_rows(spark):
    rows = [("a b", "x", 1.5)] * 3
    docs = spark.createDataFrame(rows, "text string, n_words string, mean_word_chars double")
    out = quality_rules.judge(docs)
    assert [r.n_words for r in out.collect()] == [2, 2, 2]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_plan_runs_no_python_and_no_shuffle(spark):
    docs = spark.range(3).withColumn("text", F.lit("a b c"))
    plan = quality_rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_labelled_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    judged = quality_rules.judge(docs).filter("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.1
