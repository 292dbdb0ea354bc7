"""Personal data in whole texts, found by anchor expansion.

An Aho-Corasick automaton runs once over each text and stops at anchors: at-signs, plus signs, digits, URL schemes and
words that announce an identifier. At each anchor a small parser expands to the boundaries of the address, number,
login or secret, and validates it. Text without anchors costs one pass of the automaton and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.slices import in_slices

#: Kinds in their order of precedence where two spans start together.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: ``//user:password@`` of a URL, from the colon of its scheme.
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
ACCOUNT = re.compile(r"(?:\s?(?:no\.?|number|nr\.?))?\s?[:=#]?\s?([A-Z]{0,3}[0-9](?:[\x20-]?[A-Z0-9]){6,32})(?![A-Za-z0-9])")
SECRET = re.compile(r"""\s?[:=]\s?["']?([A-Za-z0-9+/_=-]{16,})""")

ACCOUNT_CUES = "iban account konto cuenta compte passport ssn".split()
SECRET_CUES = "token secret password passwd api_key apikey access_key".split()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


@cache
def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for key, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789")]:
        anchors.add_word(key, (kind, len(key)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                anchors.add_word(form, (kind, len(form)))
    anchors.make_automaton()
    return anchors


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` by start, then kind; positions are code points and the end is exclusive."""
    found = []
    done = dict.fromkeys(("email", "ip", "card", "phone"), 0)  # where each kind's next match may start
    for last, (kind, width) in _automaton().iter(text):
        at = last + 1 - width
        if kind == "email" and at >= done["email"]:
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                found.append(("email", start, domain.end()))
                done["email"] = domain.end()
        elif kind == "digit":
            first = at == 0 or not "0" <= text[at - 1] <= "9"  # the rest of a run of digits matches no better
            if at >= done["ip"] and first and (m := IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                    found.append(("ip", at, m.end()))
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", at, m.end()))
        elif kind == "phone" and at >= done["phone"] and (m := PHONE.match(text, at)):
            done["phone"] = m.end()
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", at, m.end()))
        elif kind == "login" and (m := LOGIN.match(text, at)):
            found.append(("login", *m.span(1)))
        elif kind in ("account", "secret") and (m := (ACCOUNT if kind == "account" else SECRET).match(text, last + 1)):
            if sum("0" <= c <= "9" for c in m[1]) >= 6:
                found.append((kind, *m.span(1)))
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, e.g. ``<email>``; overlapping spans become one, of the first kind."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = batch.column("text").to_pylist()
        spans = [find_spans(t) if t else [] for t in texts]
        redacted = [t and redact(t, s) for t, s in zip(texts, spans)]
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(rows, kind), pa.array(redacted, pa.string())], names=["row", "spans", "redacted"]
        )


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``spans`` (kind, start, end) and ``redacted``, the text with every span replaced by its kind.

    Null texts have no spans and stay null. Each row of the input comes out once; columns named like the new ones are
    replaced.
    """
    others = [c for c in docs.columns if c not in (text, "spans", "redacted")]
    packed = docs.select(F.struct(*[F.col(c) for c in [*others, text]]).alias("row"), F.col(text).alias("text"))
    scanned = packed.mapInArrow(_scan, f"row {packed.schema['row'].dataType.simpleString()}, spans {SPANS}, redacted string")
    return scanned.select("row.*", "spans", "redacted")
