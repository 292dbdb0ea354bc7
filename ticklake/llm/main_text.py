"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element, and each line weighs its length. Lines that are mostly links
weigh nothing, and neither do those outside the article elements of a page that has some. The sum of weights over a
sliding window of lines surges where an article begins and dives where it ends. The text between the surge and the dive
with the most text is the article.

Tags and classes only help: menus, notices, adverts, forms and the like are left out, unless the page's article lies in
them. Inside an article they are no lines at all, so however long they are, the text around them stays together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window: so many lines without text in a row end an article.
WINDOW = 12

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img td th".split())
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
AROUND = frozenset("nav footer aside form menu dialog".split())
#: Words in a class or id that mark what is not the article.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)

HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")

#: Mark of all elements whose text no reader sees.
NEVER_SHOWN = -1


class _Lines(HTMLParser):
    """Collects (text, mark, article, share of it in links) for each block of a page.

    Elements that look like no part of an article have a mark, a number. A block has the mark and the article element
    next around it; 0 is none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, float]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, int, int]] = []  # tag, mark and article around it
        self.count: Counter[str] = Counter()
        self.mark = self.article = 0
        self.marks = [0]  # for each mark the next one around it
        self.articles = [("", 0, 0)]  # tag, mark, next article around it

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.mark, self.article, self.linked / len(text)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.parts.append(" " * (tag in ("br", "td", "th")))
        else:
            self.end_line()
        if tag in VOID:
            return
        names = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id")).lower()) if attrs else ()
        unseen = tag in HIDDEN or any(k == "hidden" or k == "style" and HIDING.search(v or "") for k, v in attrs)
        marked = unseen or tag in AROUND or tag == "header" and not self.article or tag not in ("html", "body") and not MARKS.isdisjoint(names)
        if marked and tag in INLINE:
            self.end_line()
        self.open.append((tag, self.mark, self.article))
        self.count[tag] += 1
        if unseen:
            self.mark = NEVER_SHOWN
        elif marked and self.mark != NEVER_SHOWN:
            self.marks.append(self.mark)
            self.mark = len(self.marks) - 1
        if tag in ("article", "main") and self.mark != NEVER_SHOWN:
            self.articles.append((tag, self.mark, self.article))
            self.article = len(self.articles) - 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        while self.count[tag]:
            last, mark, article = self.open.pop()
            if mark != self.mark:
                self.end_line()
            self.count[last] -= 1
            self.mark, self.article = mark, article
            if last == tag:
                break

    def handle_data(self, data):
        self.parts.append(data)
        if self.count["a"]:
            self.linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """``<![...`` means nothing in a page but for character data; like a browser, skip it up to the next bracket."""
        is_data = self.rawdata.startswith("<![CDATA[", i)
        return super().parse_marked_section(i, report) if is_data else self.parse_bogus_comment(i)

    def around_article(self) -> set[int]:
        """0 and the marks around the page's article: its main element, or else an unmarked or the longest article."""
        sizes = [0] * len(self.articles)
        for text, mark, article, _ in self.lines:
            if mark == self.articles[article][1]:
                sizes[article] += len(text)
        for k in range(len(sizes) - 1, 0, -1):
            _, mark, outer = self.articles[k]
            if mark == self.articles[outer][1]:
                sizes[outer] += sizes[k]
        rank = lambda k: (self.articles[k][0] == "main", not self.articles[k][1], sizes[k])
        mark = self.articles[max((k for k in range(1, len(sizes)) if sizes[k]), key=rank, default=0)][1]
        around = {0}
        while mark:
            around.add(mark)
            mark = self.marks[mark]
        return around


def extract(html: str) -> str:
    """The article of one page, its blocks joined by newlines; empty if there is none."""
    page = _Lines()
    cut = CUT_TAG.search(html, html.rfind(">") + 1)
    page.feed(html[: cut.start()] if cut else html)
    page.close()
    page.end_line()
    around = page.around_article()
    within = [False]
    for _, mark, outer in page.articles[1:]:
        within.append(within[outer] or mark in around)
    found = [(text, mark in around, within[article], linked) for text, mark, article, linked in page.lines]
    has_article = any(kept and inside for _, kept, inside, _ in found)
    prose = lambda inside, linked: inside if has_article else linked <= 0.5
    lines = [(text, kept and prose(inside, linked)) for text, kept, inside, linked in found if kept or has_article and not inside]
    weights = [len(text) * counts for text, counts in lines]
    sums = [0, *accumulate(weights)]
    best, start = (0, 0, 0), None
    for k in range(len(weights) + 1):
        ahead = sums[min(k + WINDOW, len(weights))] - sums[k]
        if start is None and ahead:
            start = k
        elif start is not None and not ahead:
            best = max(best, (sums[k] - sums[start], -start, -k))
            start = None
    _, start, end = best
    return "\n".join(line[0] for line, weight in zip(lines[-start:-end], weights[-start:-end]) if weight)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Append ``text``, the article of each page; empty for null or empty html. A column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page) if page else "" for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    others = [F.col(c) for c in pages.columns if c not in ("text", html)]
    packed = pages.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col(html).alias("html"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, text string").select("row.*", "text").drop("_")
