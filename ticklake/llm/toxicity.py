"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words of a clause become marks: insult, harm, target, negation and report. A chain of transducers rewrites the marks:
harm that meets a target is a threat; an insult after a target is aimed at somebody; insults and threats after a negation
or a verb of speech are denied or reported. The composed machine reads a clause once and tells what was matched, and a
text's score grows with the weights of its matches, so a word alone doesn't decide.

Insults are beginnings of words, learned from labelled texts with their weights, since languages build compounds and
inflect. How much each kind of match counts is fitted on labelled texts that the insults were not learned from.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import stored

INSULT, HARM, TARGET, NEGATION, REPORT = "insult", "harm", "target", "negation", "report"
THREAT, AIMED, DENIED, REPORTED = "threat", "aimed insult", "denied", "reported"
#: Matches that count, and how much each does before anything is learned.
MATCHES = {INSULT: 2.0, AIMED: 2.5, THREAT: 2.5, DENIED: 1.0, REPORTED: 1.0}
BIAS = -4.0

#: Word marks in English, German, French and Spanish.
WORD_MARKS = {
    TARGET: "you your he she they him her them du dich dir ihr euch er sie tu te toi vous il elle ils tú usted ustedes él ella ellos",
    HARM: "kill hurt destroy burn shoot töten umbringen zerstören verbrennen tuer détruire brûler frapper matar destruir quemar golpear",
    NEGATION: "not never no nobody nicht nie kein keine niemand pas jamais aucun personne nunca jamás nadie ningún",
    REPORT: "said says called quoted wrote sagte nannte schrieb zitierte dit disait appelé écrit dijo dice llamó escribió",
}

#: Labelled texts of each class that are learned from, at most; the ones with the lowest hash of their id.
LEARNED_TEXTS = 4000
#: Word beginnings that a lexicon holds, at most.
LEXICON_SIZE = 5000
#: Share of toxic texts that must hold a beginning, and the least weight.
LEAST_SHARE = 0.01
LEAST_WEIGHT = 1.2
#: Weight from which a beginning counts even if it always comes with stronger ones.
SURE_WEIGHT = 3.5
BEGINNINGS = range(3, 11)

CLAUSE_END = re.compile(r"[.!?;:,|\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Transducer:
    """A machine that reads marks and writes marks; a pair that has no arc keeps the state and copies the mark."""

    arcs: Mapping[tuple[object, str], tuple[object, str]]
    start: object = ""

    def step(self, state: object, mark: str) -> tuple[object, str]:
        return self.arcs.get((state, mark), (state, mark))

    def then(self, other: Transducer) -> Transducer:
        """The machine that passes each mark through this one and on through the other."""
        arcs, pairs = {}, [(self.start, other.start)]
        for pair in pairs:  # grows while it is read
            for mark in {*WORD_MARKS, *MATCHES}:
                own, out = self.step(pair[0], mark)
                next_, out = other.step(pair[1], out)
                arcs[pair, mark] = (own, next_), out
                if (own, next_) not in pairs:
                    pairs.append((own, next_))
        return Transducer(arcs, (self.start, other.start))


def after(first: str, rewrites: Mapping[str, str]) -> Transducer:
    """Rewrites marks once the first one has come by."""
    return Transducer({("", first): ("seen", first)} | {("seen", mark): ("seen", out) for mark, out in rewrites.items()})


GRAMMAR = reduce(Transducer.then, [
    after(HARM, {TARGET: THREAT}),
    after(TARGET, {INSULT: AIMED}),
    after(NEGATION, dict.fromkeys((INSULT, AIMED, THREAT), DENIED)),
    after(REPORT, dict.fromkeys((INSULT, AIMED, THREAT, DENIED), REPORTED)),
])


def strongest(words: Iterable[str], insults: Mapping[str, float]) -> str | None:
    """The beginning with the most weight among those of the words; None if no word has a known one."""
    known = {start for w in words for k in BEGINNINGS if k <= len(w) and (start := w[:k]) in insults}
    return max(known, key=lambda start: (insults[start], start), default=None)


class Marks(dict):
    """Mark and weight of each word, or None; remembers words it has looked up."""

    REMEMBERED = 200_000

    def __init__(self, insults: Mapping[str, float]):
        self.insults = insults
        self.fixed = {word: (mark, float(mark == HARM)) for mark, words in WORD_MARKS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        found = self.fixed.get(word)
        if not found and (start := strongest([word], self.insults)):
            found = INSULT, self.insults[start]
        if len(word) <= 40:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[word] = found
        return found


def matches(text: str, marks: Marks) -> list[float]:
    """Total weight of each kind of match in a text."""
    total = dict.fromkeys(MATCHES, 0.0)
    for clause in CLAUSE_END.split(text.lower()):
        found = [m for word in WORD.findall(clause) if (m := marks[word])]
        if not any(weight for _, weight in found):
            continue
        state = GRAMMAR.start
        for mark, own in found:
            state, out = GRAMMAR.step(state, mark)
            if out in total:
                total[out] += own or 1.0
    return list(total.values())


@dataclass(frozen=True)
class Model:
    """Learned insults, and what a match of each kind adds to a text's log-odds."""

    insults: Mapping[str, float]
    weights: tuple[float, ...] = tuple(MATCHES.values())
    bias: float = BIAS


def _features(texts: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Append ``matches`` to rows with a column ``text``, which is dropped."""
    kept = [c for c in texts.columns if c != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks(insults)
        for batch in batches:
            found = [matches(t.as_py() or "", marks) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"matches": pa.array(found, pa.list_(pa.float64()))})

    return texts.mapInArrow(read, ", ".join(f"`{n}` {t}" for n, t in texts.dtypes if n != "text") + ", matches array<double>")


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each beginning of a word at least once, and at least twice."""
    counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])

    def flush() -> pa.RecordBatch:
        columns = np.array(list(counts.values()), "i8").reshape(-1, 4).T
        rows = pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), *map(pa.array, columns)], names=["start", "toxic1", "clean1", "toxic2", "clean2"])
        counts.clear()
        return rows

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = WORD.findall((text.as_py() or "").lower())
            for start, n in Counter(w[:k] for w in words for k in BEGINNINGS if len(w) >= k).items():
                counts[start][1 - toxic] += 1
                counts[start][3 - toxic] += n > 1
            if len(counts) > 500_000:
                yield flush()
    yield flush()


def learn_insults(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic texts hold clearly more often, with the logarithm of how much more.

    ``texts`` has columns ``text`` and ``toxic``. Each beginning is judged by the texts that hold it once or more, and by
    those that hold it again, where each occurrence gets half the weight. Its frequency in toxic texts is taken two
    standard deviations low and must reach one in a hundred, so rare words don't enter by chance.
    """
    sizes = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = max(sizes[0] or 0, 1), max(sizes[1] - (sizes[0] or 0), 1)
    counts = texts.select("text", "toxic").mapInArrow(_count_beginnings, "start string, toxic1 long, clean1 long, toxic2 long, clean2 long")
    counts = counts.groupBy("start").agg(*[F.sum(c).alias(c) for c in counts.columns[1:]])
    ratio = lambda t, c: F.greatest((F.col(t) - 2 * F.sqrt(t)) / toxic / ((F.col(c) + 1) / clean), F.lit(1.0))
    weight = F.greatest(F.log(ratio("toxic1", "clean1")), F.log(ratio("toxic2", "clean2")) / 2)
    found = counts.where(F.col("toxic1") >= max(3, LEAST_SHARE * toxic)).select("start", "toxic1", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    rows = {r["start"]: r for r in found.orderBy(F.desc("weight"), "start").limit(LEXICON_SIZE).collect()}
    # A beginning that always goes on with the same letter says no more than the longer one.
    covered = {s[:-1] for s, r in rows.items() if s[:-1] in rows and rows[s[:-1]]["toxic1"] == r["toxic1"]}
    return _needed(texts, {s: r["weight"] for s, r in rows.items() if s not in covered}, LEAST_SHARE * toxic)


def _needed(texts: DataFrame, insults: dict[str, float], least: float) -> dict[str, float]:
    """The beginnings that are sure, or the strongest sign in at least so many toxic texts.

    The others only go along with stronger ones, and would add up in long clean texts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [strongest(WORD.findall((t.as_py() or "").lower()), insults) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["start"])

    counts = texts.where("toxic = 1").select("text").mapInArrow(read, "start string").groupBy("start").agg(F.count("*").alias("n"))
    signs = {r["start"] for r in counts.where(F.col("n") >= max(2, least)).collect()}
    return {s: w for s, w in insults.items() if s in signs or w >= SURE_WEIGHT}


def fit_weights(found: np.ndarray, toxic: np.ndarray, shift: float) -> tuple[tuple[float, ...], float]:
    """Logistic regression that stays near the weights set beforehand where texts tell little.

    ``shift`` corrects the bias for the share of toxic texts among those sampled.
    """
    x = np.column_stack([np.log1p(found), np.ones(len(found))])
    start = w = np.array([*MATCHES.values(), BIAS])
    pull = np.array([1.0] * len(MATCHES) + [0.1])
    loss = lambda w: np.logaddexp(0, (1 - 2 * toxic) * (x @ w)).sum() + (pull * (w - start) ** 2).sum() / 2
    for _ in range(25):
        p = np.exp(-np.logaddexp(0, -(x @ w)))
        slope = x.T @ (toxic - p) - pull * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        while loss(w + step) > loss(w) and abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return tuple(map(float, np.maximum(w[:-1], 0))), float(w[-1] + shift)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> Model:
    """Learn a model from the texts that ``labels (id, toxic)`` covers.

    At most 4,000 texts of each class are used, three quarters of them for the insults. Rows without a label are
    ignored. Without toxic texts the model knows threats only.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic")).withColumn("at", F.xxhash64("id"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    picked = reduce(DataFrame.union, [known.where(F.col("toxic") == k).orderBy("at", "id").limit(LEARNED_TEXTS) for k in (0, 1)])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    texts = stored(texts.join(F.broadcast(picked), "id").select("text", "toxic", (F.pmod("at", F.lit(4)) > 0).alias("teaches")), "labelled")
    insults = learn_insults(texts.where("teaches"))
    rows = _features(texts.where("NOT teaches").select("text", "toxic"), insults).collect()
    found, toxic = np.array([r["matches"] for r in rows]).reshape(-1, len(MATCHES)), np.array([r["toxic"] for r in rows])
    if len(set(toxic)) < 2:
        return Model(insults)
    odds = lambda p: math.log(p / (1 - p))
    return Model(insults, *fit_weights(found, toxic, odds(share) - odds(toxic.mean())))


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(id, score, matches)``: how likely each text is toxic, from 0 to 1, and the weight of its matches by kind.

    Only the text counts. Null and empty texts match nothing and get the lowest score.
    """
    found = _features(docs.select(F.col(id_column), F.col(text).alias("text")), model.insults)
    odds = reduce(lambda total, k: total + model.weights[k] * F.log1p(F.col("matches")[k]), range(len(MATCHES)), F.lit(model.bias))
    return found.withColumn("score", 1 / (1 + F.exp(-odds))).select(id_column, "score", "matches")
