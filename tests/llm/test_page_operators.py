"""Operators on web pages and embeddings. All pages, URLs and vectors are made up for the tests."""

import base64
import hashlib
import random
import re
import time

import numpy as np
import pytest

from lexiflow.llm import embedding_dedup, page_templates, url_filter, warc_bundles
from lexiflow.llm.staging import connected_components
from lexiflow.session import work_dir

PAGES = "page_id long, url string, html string, host string, text string, id long"


def _page(body, top="<nav><a href='/'>Home</a></nav>"):
    return f"<html><head><title>t</title><script>var a='</p>';</script></head><body>{top}{body}<footer>(c)</footer></body></html>"


def test_main_text(spark):
    article = _page("<article><h1>A &amp; B</h1><p><b>One<br>two <p>three</article><div class='comments'><p>no</div>")
    plain = [_page(f"<div class=box>Sign up today</div><div class=body><p>Story {k} begins.</p><p>Same end.</p></div>")
             for k in range(6)]
    rows = [(1, "http://a.org/1", article), (2, "http://a.org/2", None), (3, None, "<p>no host")]
    rows += [(10 + k, f"http://b.org/{k}", text) for k, text in enumerate(plain)]
    pages = spark.createDataFrame([(*r, "h", "t", 0) for r in rows], PAGES)
    got = {r.page_id: (r.text, r.n_chars) for r in page_templates.main_text(pages).collect()}
    assert got[1] == ("A & B\n\nOne two\n\nthree", 21)
    assert (got[2], got[3]) == (("", 0), ("no host", 7))
    assert all(got[10 + k][0] == f"Story {k} begins.\n\nSame end." for k in range(6))
    assert page_templates.main_text(pages.limit(0)).collect() == []


def test_main_text_in_named_wrappers(spark):
    story = "<article><h1>Title</h1><p>Story of the day.</p></article>"
    tail = "<div class='site-footer'>Imprint</div><div class='related'><article><p>Other.</p></article></div>"
    bodies = [f"<body class='{name}'>{story}{tail}</body>" for name in ("has-sidebar", "no-sidebar", "fixed-header", "sidebar")]
    bodies += [f"<body><div class='{name}'>{story}</div>{tail}</body>" for name in ("has-sidebar", "fixed-header", "widget")]
    bodies += [f"<body><div class='{name}'><h1>Title</h1><p>Story of the day.</p><div class='comment-list'>No.</div></div>"
               "<div class='site-footer'>Imprint</div></body>" for name in ("no-sidebar", "sidebar")]
    pages = spark.createDataFrame([(k, f"http://h{k}.org/", f"<html>{b}</html>", "h", "t", 0) for k, b in enumerate(bodies)],
                                  PAGES)
    got = {r.page_id: r.text for r in page_templates.main_text(pages).collect()}
    assert got == dict.fromkeys(range(len(bodies)), "Title\n\nStory of the day.")


def test_main_text_of_copies_and_repeated_notices(spark):
    copies = ["<h1>Title</h1><p>Only paragraph.</p>", "<div class='story'><h1>Title</h1><p>Only paragraph.</p></div>",
              "<article><h1>Title</h1><p class='lead'>Lead.</p><blockquote>Quote.</blockquote><pre>Code.</pre></article>"]
    texts = ["Title\n\nOnly paragraph."] * 2 + ["Title\n\nLead.\n\nQuote.\n\nCode."]
    rows = [(f"http://copies{k}.org/{n}", f"<body>{copy}<footer>Visit {n}</footer></body>", texts[k])
            for k, copy in enumerate(copies) for n in range(3)]
    # Three pages with a notice on a host of many pages with another layout.
    rows += [(f"http://big.org/n{n}", f"<body><div class='box'><p>Try our app.</p></div><div class='b'><p>Report {n}.</p></div></body>",
              f"Report {n}.") for n in range(3)]
    rows += [(f"http://big.org/{n}", f"<body><article><p>Story {n}.</p></article></body>", f"Story {n}.") for n in range(200)]
    pages = spark.createDataFrame([(k, url, page, "h", "t", 0) for k, (url, page, _) in enumerate(rows)], PAGES)
    got = {r.page_id: r.text for r in page_templates.main_text(pages).collect()}
    assert got == {k: text for k, (_, _, text) in enumerate(rows)}


def test_url_places_against_plain_rules(spark):
    """Random made-up URLs, hosts with spaces and line breaks among them."""
    rng = random.Random(9)
    pieces = ["a b.", "www.", "xexample.org", "example.org", "EXAMPLE.org", "org", "com", "\n.", ".", "/es/", "/en/1", "/de/", "/fr/", "/", "?", "#", "x"]
    urls = ["http://" + "".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(1500)]
    pages = spark.createDataFrame([(k, u, None, "h", "t", 0) for k, u in enumerate(urls)], PAGES)
    for r in url_filter.judged_urls(pages).collect():
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", urls[r.page_id], re.S).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.PLACE_RULES
                if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_url_rules(spark):
    urls = ["http://example.org/es/1", "https://www.Example.ORG/en/12?x=/es/", "http://example.org/en/2", "http://a.com/de/",
            "http://a.com/fr/x#y", "http://notexample.org/es/", "http://www.cheap-pills.example.net/a", "no scheme", None,
            "http://example.org", "http://xcheap-pills.net/"]
    pages = spark.createDataFrame([(k % 10, u, None, "h", "t", 0) for k, u in enumerate(urls)], PAGES)
    got = {(r.host, r.path): (r.rule, r.verdict) for r in url_filter.judged_urls(pages).collect()}
    assert got == {
        ("example.org", "/es/1"): ("example.org/es/", "block"), ("www.example.org", "/en/12"): ("example.org/en/1", "block"),
        ("example.org", "/en/2"): ("org/", "allow"), ("a.com", "/de/"): ("com/de/", "block"),
        ("a.com", "/fr/x"): ("com/fr/", "allow"), ("notexample.org", "/es/"): ("org/", "allow"),
        ("www.cheap-pills.example.net", "/a"): (None, "block"), ("", ""): (None, "allow"),
        ("example.org", ""): (None, "allow"), ("xcheap-pills.net", "/"): (None, "allow")}
    assert url_filter.judged_urls(pages).count() == len(urls)
    assert url_filter.judged_urls(pages.limit(0)).collect() == []
    with pytest.raises(ValueError, match="no literal word"):
        url_filter.judged_urls(pages, rules=url_filter.rule_table(spark, [], ["*"]))


def test_archives(spark):
    htmls = ["same", "other é", "same", None, "", "long " * 100_000, "same"]
    rows = [(k + 5, f"http://x.org/\n{k}", h, "h", "t", 0) for k, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, PAGES).repartition(2)
    folder = work_dir(spark, "archive-test")
    index = warc_bundles.write_archives(pages, folder)
    got = {r.id: r for r in warc_bundles.read_archives(index, folder).collect()}
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        first = min(r[0] for r in rows if (r[2] or "") == (html or ""))
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.payload == (data if first == page_id else None)
    parts = warc_bundles.read_archives(index, folder, task_bytes=1 << 18)
    assert parts.rdd.getNumPartitions() > 1
    assert sorted(r.id for r in parts.collect()) == sorted(got)
    nothing = warc_bundles.write_archives(pages.limit(0), folder)
    assert warc_bundles.read_archives(nothing, folder).collect() == []


def test_near_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 32))
    data = np.repeat(centres, 8, axis=0) + 0.12 * rng.standard_normal((320, 32))
    data[5] = data[9]
    rows = [(k, x.tolist(), 1) for k, x in enumerate(data)]
    bad = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0]]
    rows += [(1000 + k, x, None) for k, x in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, content int").repartition(3)
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    lowest = np.arange(len(data))
    for _ in range(20):
        lowest = np.where(near, lowest, len(data)).min(axis=1)
    expected = {k: (int(near[k].sum()) - 1, int(lowest[k]), int(lowest[k]) == k) for k in range(len(data))}
    expected |= {1000 + k: (0, 1000 + k, True) for k in range(len(bad))}
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).collect() == []


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100), (None, 3), (70, 60), (60, 70), (65, 70)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == [(k, 0) for k in range(41)] + [(60, 60), (65, 60), (70, 60)]


@pytest.mark.parametrize("page, blocks", [
    ("<a " * 330_000, 1), ("<a " * 330_000 + '">', 1), ("<a \"'" * 200_000 + ">", 1), ("<!" * 500_000, 1), ("< " * 500_000 + ">", 1),
    ("<div>x" * 170_000, 170_000), ("<div>" * 90_000 + "</ul>" * 90_000 + "x", 1)])
def test_broken_pages_take_linear_time(page, blocks):
    """Made-up megabytes of broken markup, any of which would take minutes or more if each tag were followed to the end."""
    start = time.process_time()
    assert len(page_templates.ranked(page)) == blocks
    assert time.process_time() - start < 30


def test_markup_that_begins_no_tag_is_text():
    page = "<p>1 < 2 <a title='x>y'>and</a> <b \"never ends</p><!-- > --> <3</p><!doctype x><br>end<"
    assert [text for _, text in page_templates.blocks_of(page)] == ["1 < 2 and <b \"never ends", "<3", "end<"]
