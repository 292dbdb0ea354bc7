"""Quality rules for documents: a table of thresholds compiled into one projection of built-in functions.

Every rule bounds one measure of a text. The measures are counts and ratios of words, symbols, stop words and lines;
no user function runs, so the whole check stays inside Spark's own expressions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import computed_once, let, words_of

#: Frequent function words of English, French, German and Spanish, in lower case; words of a text count in any case.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from "
    "de la le et les des en un du une que pour est dans qui par sur pas au avec "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als "
    "el y los se las del por con no una su para al es lo"
).split()

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        value = F.col(self.measure)
        bounds = [value >= self.low] if self.low is not None else []
        bounds += [value <= self.high] if self.high is not None else []
        return reduce(Column.__and__, bounds, F.lit(True))


#: Thresholds for prose in languages written with spaces.
PROSE_RULES = (
    Rule("mean_word_chars", low=2.5, high=12.0),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.08),
    Rule("dup_line_ratio", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words that stand in a three-word window found at least twice in the same text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def repeated_starts(ordered: Column) -> Column:
        same = lambda w, at: F.coalesce(F.get(ordered, at)["h"] == w["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda w, k: same(w, k + 1) | same(w, k - 1)), lambda w: w["i"])

    covered = let(F.sort_array(windows), repeated_starts)
    covered = F.flatten(F.transform(covered, lambda i: F.array(i, i + 1, i + 2)))
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the measures that rules can bound, and the counts behind them.

    Null and blank texts have no words: every count and ratio is 0. Columns of the input that bear the name of a
    measure are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    words = F.col("_words")
    total = lambda of: F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + of(w))
    counted = counted.withColumns({
        "n_words": computed_once(F.size(words).cast("long")),
        "word_chars": total(lambda w: F.length(w)),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": computed_once(_repeat_words(words).cast("long")),
        "_stop": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
    })
    per_word = lambda n: F.coalesce(F.try_divide(F.col(n), F.col("n_words")), F.lit(0.0))
    return counted.withColumns({
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_ratio": per_word("_stop"),
        "dup_line_ratio": F.coalesce(F.try_divide(F.col("n_dup_lines"), F.col("n_lines")), F.lit(0.0)),
    }).drop("_words", "_lines", "_stop")


def judge(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, text: str = "text") -> DataFrame:
    """Measure every document and append ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows. A document is kept
    when it passes that and every rule. Null and blank texts fail. One row out for each row in.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when(~r.holds(), F.lit(r.measure)) for r in rules]).cast("array<string>"))
    return measure(docs, text).withColumns({"base_failed": base_failed, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
