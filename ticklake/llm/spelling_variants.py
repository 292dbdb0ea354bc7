"""Groups of spelling variants: words of a corpus that lie one inserted, deleted or replaced letter apart.

Two such words share their first or their last half, so words meet in blocks by their halves. In a block, an index holds
for every (position, letter) the words that have it there, as one bit for each word. Reading a word letter by letter,
a few operations on these bitsets follow all listed words at once: those that match so far without an error, and those
with one error, whose letters stand one position ahead, in place, or one position behind.

Bits are in order of frequency, so the lowest bit found is a word's most frequent neighbour. Only the number of
neighbours and the best one leave a block; pairs are never listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.words import ASCII_UPPER

MIN_LETTERS = 5
MIN_COUNT = 3
#: Words that are listed in one index; a block with more is dealt out as tiles.
TILE_WORDS = 16_384


def letter_runs(text: Column, least: int = MIN_LETTERS) -> Column:
    """The runs of at least so many Latin letters of a text, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))


def vocabulary(words: DataFrame, least: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """Rows ``(word, n)``: the words of a column ``word`` that are long and frequent enough, with their occurrences."""
    return words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


class PositionIndex:
    """Words of one block as bitsets: bit k stands for the k-th word."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.long: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.long[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def near(self, word: str, half: int, by_start: bool) -> int:
        """Listed words one error away, of those that belong in this block.

        A pair belongs where ``half`` is half the length of its shorter word, and among the blocks of last halves only
        if its first halves differ. So each pair is found in one block.
        """
        at, size = self.at.get, len(word)
        exact, replaced, longer, shorter, same_start = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | exact & ~here
            longer = (longer | exact) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | exact
            exact &= here
            if i + 1 == half:
                same_start = exact
            if not (exact | replaced | longer | shorter):
                return 0
        found = 0
        if size // 2 == half:
            found = replaced & self.long.get(size, 0) | (longer | exact) & self.long.get(size + 1, 0)
        if (size - 1) // 2 == half:
            found |= shorter & self.long.get(size - 1, 0)
        return found if by_start else found & ~same_start


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each tile: how many neighbours it has there, and the most frequent of them."""
    for batch in batches:
        out = []
        for half, by_start, members in zip(*(batch.column(c).to_pylist() for c in ("half", "by_start", "members"))):
            listed = sorted((-m["n"], m["word"]) for m in members if m["listed"])
            index = PositionIndex([word for _, word in listed])
            for m in members:
                if m["asks"] and (found := index.near(m["word"], half, by_start)):
                    out.append((m["word"], found.bit_count(), *listed[(found & -found).bit_length() - 1]))
        word, near, rank, best = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(near, pa.int64()), pa.array(rank, pa.int64()), pa.array(best, pa.string())],
            names=["word", "n_near", "rank", "best"],
        )


def _tiles(words: DataFrame) -> DataFrame:
    """Blocks of words that share a half, as rows ``(half, by_start, members)`` of bounded size.

    The words of a large block are dealt out over chunks. Each chunk is listed in a tile for every chunk of words that
    ask, so all words of a block meet.
    """
    size = F.length("word")
    half = F.explode(F.array_distinct(F.array(F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int"))))
    halves = words.withColumn("half", half).withColumn("by_start", F.explode(F.array(F.lit(True), F.lit(False))))
    part = F.when(F.col("by_start"), F.left("word", "half")).otherwise(F.right("word", "half"))
    halves = halves.withColumn("part", part)
    block = ["half", "by_start", "part"]
    blocks = halves.groupBy(*block).agg(F.count("*").alias("members")).where("members > 1")
    dealt = halves.join(blocks.select(*block, F.ceil(F.col("members") / TILE_WORDS).alias("chunks")), block)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("word"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    alone = F.col("own") == F.col("other")
    role = lambda lists, asks, listed: F.struct(lists.alias("lists"), asks.alias("asking"), F.lit(listed).alias("listed"), (alone | F.lit(not listed)).alias("asks"))
    own, other = F.col("own"), F.col("other")
    roles = F.when(alone, F.array(role(own, other, True))).otherwise(F.array(role(own, other, True), role(other, own, False)))
    dealt = dealt.withColumn("role", F.explode(roles)).select(*block, "word", "n", "role.*")
    members = F.collect_list(F.struct("word", "n", "listed", "asks")).alias("members")
    return dealt.groupBy(*block, "lists", "asking").agg(members).select("half", "by_start", "members")


def variants(words: DataFrame) -> DataFrame:
    """Rows ``(word, form, root, n, n_near, form_n)`` for a stored vocabulary ``(word, n)`` of distinct words.

    ``n_near`` counts the words one letter apart. The most frequent of them (ties: the first in code-point order) is the
    word's ``form`` if it is at least twice as frequent as the word, and ``form_n`` its frequency; else both are null.
    ``root`` is where following the forms ends, the word itself if it has none.
    """
    near = _tiles(words).mapInArrow(_search, "word string, n_near long, rank long, best string")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "best")).alias("best"))
    judged = words.join(near, "word", "left").withColumn("taken", -F.col("best.rank") >= 2 * F.col("n"))
    judged = judged.select(
        "word", F.when(F.col("taken"), F.col("best.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("taken"), -F.col("best.rank")).alias("form_n"),
    )
    judged = stored(judged, "variants")
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where each word's chain of steps ``(word, root)`` ends; every pass doubles the length that is covered.

    Each form is twice as frequent as the word before it, so chains end, after few passes.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left"), "roots")
        moved = steps.where("next IS NOT NULL")
        steps = steps.select("word", F.coalesce("next", "root").alias("root"))
        if moved.isEmpty():
            return steps


def document_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts; see ``variants``. Null and empty texts have no words."""
    return variants(stored(vocabulary(docs.select(F.explode(letter_runs(F.col(text))).alias("word"))), "vocabulary"))
