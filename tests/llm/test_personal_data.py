"""All addresses, numbers and secrets here are made up for the tests."""

import re

from hypothesis import example, given, settings
from hypothesis import strategies as st

from ticklake.llm import personal_data as P


def base_by_regex(text):
    """The four basic kinds by plain scans of the whole text."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and P.passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], P.KINDS.index(s[0])))


PIECES = ["@", ".", "a", "b.c", "x@y.z", "0", "1", "255", "256", ".1", "10.0.0.1", "+1 (555) 010-9999", "4111 1111 1111 1111",
          " ", "-", "\n", "+", "é", "\U0001f600", "٣", "00000000", "%", "://", "token = ", "iban "]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
@example("a@b.c@d.e@f.g")
@example("1.2.3.4.5.6.7.8.999.1.1.1")
def test_base_spans_equal_plain_scans(text):
    base = [s for s in P.find_spans(text) if s[0] in ("email", "ip", "card", "phone")]
    assert base == base_by_regex(text)


def test_cues_find_more():
    text = 'see https://bob:hunter2@host.example/x, IBAN: DE44 5001 0517 5407 3249 31 and token = "0123456789abcdef0123"'
    kinds = {k: text[a:b] for k, a, b in P.find_spans(text)}
    assert kinds["login"] == "bob:hunter2"
    assert kinds["account"].startswith("DE44 5001")
    assert kinds["secret"] == "0123456789abcdef0123"
    assert P.find_spans("the token was taken into account by 12 people") == []


def test_scan_keeps_rows_and_replaces_spans(spark):
    long = "word " * 200_000 + "me@example.com"
    rows = [(1, "mail me@example.com now", 7), (1, "mail me@example.com now", 7), (2, None, None), (None, "", 3), (3, long, 1)]
    out = P.scan(spark.createDataFrame(rows, "id long, text string, spans int")).collect()
    assert len(out) == 5
    assert [r.redacted for r in out if r.id == 1] == ["mail <email> now"] * 2
    assert [(r.redacted, r.spans) for r in out if r.id == 2] == [(None, [])]
    assert [r.redacted for r in out if r.id is None] == [""]
    assert [(s.start, s.end) for r in out if r.id == 3 for s in r.spans] == [(1_000_000, 1_000_014)]
    assert P.scan(spark.createDataFrame([], "id long, text string")).count() == 0
