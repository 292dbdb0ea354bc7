"""The pages and their texts are made up for the tests."""

import hashlib
import random
import time
from collections import Counter
from itertools import combinations

import pytest

from ticklake.llm import main_text, url_rules, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>long long long";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- ad --><div class="ad">Buy &amp; save</div>
<article><h1>The   title</h1><p>First <b>bold</b>&nbsp;text<br>goes on &lt;here&gt;<p>Short.<div class="sidebar">More links</div><p>Last
line</p><section id="comments"><p>I disagree entirely with this</p></section></article><form>Sign up</form><footer>&copy; me</footer>"""


def test_article_without_what_surrounds_it():
    assert main_text.extract(PAGE) == "The title\nFirst bold text goes on <here>\nShort.\nLast line"


def test_pages_without_an_article_element():
    body = "".join(f"<p>Paragraph {i} with a good deal of text in it.</p>" for i in range(5))
    text = main_text.extract(f"<div id=menu>Menu</div><div>{body}</div><div class='footer'>End</div>")
    assert text.split("\n") == [f"Paragraph {i} with a good deal of text in it." for i in range(5)]
    assert main_text.extract("") == main_text.extract("<nav>only a menu</nav>") == ""
    assert main_text.extract("plain &amp text") == "plain & text"


@pytest.mark.parametrize("around", ["article", "div"])
def test_a_long_menu_inside_an_article_does_not_end_it(around):
    contents = "<nav><ul>" + "".join(f"<li>Part {i}</li>" for i in range(12)) + "</ul></nav>"
    page = f"<{around}><p>A short intro.</p>{contents}<p>The rest, which is longer than the intro.</p></{around}>"
    assert main_text.extract(page) == "A short intro.\nThe rest, which is longer than the intro."


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div id="page" class="has-sidebar"', "form"])
@pytest.mark.parametrize("article", ["main", "article", 'article class="post share"'])
def test_an_element_around_the_article_is_not_left_out(wrapper, article):
    comments = '<div class="comments"><article>I disagree</article></div>'
    story = f"<{article}><header>The title</header><p>The story of the page.</p></{article.split()[0]}>"
    page = f"<{wrapper}><p>Slogan</p>{story}{comments}</{wrapper.split()[0]}><div class=sidebar>Links</div>"
    assert main_text.extract(page) == "The title\nThe story of the page."


def test_marked_articles_stay_out_beside_the_main_one():
    page = '<div class="related"><article>Another story, longer than this one</article></div><article>This story</article>'
    assert main_text.extract(page) == "This story"
    assert main_text.extract("<template><main>Never shown</main></template><p>Text</p>") == "Text"


def test_a_long_menu_between_articles_parts_them():
    menu = "<nav>" + "<p>More</p>" * 12 + "</nav>"
    assert main_text.extract(f"<article>Teaser</article>{menu}<article>The longer story</article>") == "The longer story"


def test_extract_keeps_rows(spark):
    rows = [(1, PAGE, "old"), (1, PAGE, "old"), (2, None, None), (3, "", None)]
    out = main_text.extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id, len(r.text)) for r in out) == [(1, 57), (1, 57), (2, 0), (3, 0)]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "line\r\n\r\nWARC/1.1 é\U0001f600 " * 60
    rows = [(1, "http://a", long), (2, None, long), (7, "http://b\r\nX: y", long), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w", segment_chars=100)
    records = warc.read_archive(spark, f"{tmp_path}/w")
    payloads = {r.record_id.split(":")[2]: r.payload for r in records.collect()}
    assert bytes(payloads["7"]).decode() == long
    out = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.payload_digests(records).collect()}
    figures = lambda t: (len(t.encode()), hashlib.sha1(t.encode()).hexdigest())
    assert out == {
        1: (*figures(long), "revisit", 7), 2: (*figures(long), "revisit", 7), 7: (*figures(long), "response", None),
        3: (*figures(""), "response", None), 4: (*figures(""), "response", None), 5: (*figures("short"), "response", None), 6: (*figures("short"), "response", None),
    }


def test_every_row_of_repeated_pages_comes_back(spark, tmp_path):
    long, other = "x\u00e9" * 700, "y" * 1500
    rows = [(2, "u", long), (2, "u", long), (1, "u", long), (None, "u", long), (None, "v", other), (None, "v", other), (3, "u", "short"), (3, "u", "short"), (4, "u", other[:-1])]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w", segment_chars=100)
    out = warc.payload_digests(warc.read_archive(spark, f"{tmp_path}/w")).collect()
    expected = Counter()
    for page, _, html in rows:
        data = html.encode()
        ids = [p for p, _, h in rows if h == html and p is not None]
        again = len(data) >= 1000 and bool(ids) and page != max(ids)
        expected[page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", max(ids) if again else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in out) == expected


def test_a_missing_segment_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x" * 500)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/w", segment_chars=100)
    records = warc.stored(spark.read.format("binaryFile").load(f"{tmp_path}/w").where("path like '%.gz'").select("content").mapInArrow(warc._records, warc.RECORD), "r")
    lines = [r for r in records.collect() if r.segment != 2]
    assert len(lines) == records.count() - 1
    with pytest.raises(Exception, match="incomplete record"):
        warc.reassembled(records.where("segment <> 2")).collect()


RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_longest_rule_wins_and_mined_rules_judge_the_rest(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "http://badexample.net/en/1", "http://x.net", "https://x.org/fr/2", "http://x.org/FR/2", None, "no scheme", "a://b://c/d", "http://spam.com/win/1"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://h{i}.net/win/{i}") for i in range(30)]
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert out[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert out[1] == ("badexample.net", "/en/1", "net/", "block")
    assert out[2][:3] == ("x.net", "", None)
    assert out[3][2:] == ("org/fr/", "allow")
    assert out[4][:3] == ("x.org", "/FR/2", None)
    assert out[5] == out[6] == ("", "", None, "allow")
    assert out[7][:2] == ("b:", "//c/d")
    assert out[8] == ("spam.com", "/win/1", None, "block")
    assert len(out) == len(rows)


def test_links_around_plain_blocks_are_no_article():
    menu = "".join(f'<div><a href="/{i}">Some section number {i}</a></div>' for i in range(40))
    article = [f"Paragraph {i} tells a story, with <a href='#'>one link</a> in it." for i in range(6)]
    page = f"<body>{menu}{''.join(f'<div>{p}</div>' for p in article)}{menu}</body>"
    assert main_text.extract(page).split("\n") == [f"Paragraph {i} tells a story, with one link in it." for i in range(6)]


def test_malformed_and_hidden_markup():
    for middle in ("<![foo[x]]>", "<![>", "<![if IE]>", "<!>", "</>", "<p hidden>no</p>", "<div style='Display: none'><p>no</p></div>"):
        assert main_text.extract(f"<p>a</p>{middle}<p>b</p>") == "a\nb"
    start = time.process_time()
    assert main_text.extract("<p>a < b</p>" + '<a b="' * 30_000) == "a < b"
    assert time.process_time() - start < 2
    rng = random.Random(4)  # made-up broken markup
    for _ in range(3000):
        main_text.extract("".join(rng.choices(["<", ">", "<!", "<![", "[", "]]>", "--", "&#x", "<a ", "</p", "<p>", "text", '"', "'", "=", "/", "<?", "<script>", "<main>"], k=25)))


def plain_verdicts(urls, listed, min_support, min_confidence):
    """Every combination of tokens is tried against all listed URLs; the surest one that a URL has decides."""
    says, labelled = {}, [(set(tokens), listed[i]) for i, tokens in enumerate(urls) if i in listed]
    for combination in {c for tokens, _ in labelled for k in range(1, len(tokens) + 1) for c in combinations(sorted(tokens), k)}:
        verdicts = Counter(v for tokens, v in labelled if tokens.issuperset(combination))
        for verdict, n in verdicts.items():
            if n >= min_support * len(labelled) and n >= min_confidence * sum(verdicts.values()):
                says[combination] = max(says.get(combination, (0,)), (n / sum(verdicts.values()), n / len(labelled), verdict))
    return [max((s for c, s in says.items() if set(c) <= set(tokens)), default=(0, 0, "allow"))[2] for tokens in urls]


def test_mined_rules_judge_like_all_combinations(spark):
    rng = random.Random(8)
    paths = [rng.sample("abcdefg", rng.randint(0, 5)) for _ in range(400)]
    hosts = [rng.choice(["s.net", "t.org", "u.com"]) for _ in paths]
    rules = {f"{h}/{p}/": v for h, p, v in [("net", "a", "block"), ("net", "b", "allow"), ("org", "a", "allow"), ("org", "c", "block")]}
    rows = [(i, f"http://{h}/{'/'.join(p)}/") for i, (h, p) in enumerate(zip(hosts, paths))]
    out = sorted(url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect())
    tokens = [[f"host={h}", f"host={h[2:]}", *(f"path={p}" for p in parts)] for h, parts in zip(hosts, paths)]
    expected = plain_verdicts(tokens, {r.page_id: r.verdict for r in out if r.rule}, url_rules.MIN_SUPPORT, url_rules.MIN_CONFIDENCE)
    assert [r.verdict for r in out if not r.rule] == [v for r, v in zip(out, expected) if not r.rule]
    assert len({r.verdict for r in out if not r.rule}) == 2


def test_many_shared_parts_stay_cheap(spark):
    shared = "/".join(f"part{i}" for i in range(16))
    rows = [(i, f"http://h{i}.{'net' if i % 2 else 'org'}/{'fr/' if i % 4 == 0 else ''}{shared}/{i}") for i in range(200)]
    start = time.time()
    out = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()
    assert len(out) == 200 and time.time() - start < 60


def test_no_urls_at_all(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
