"""Page extraction, vector search and the fixity audit, on rows made up for the test."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.llm import page_text, pivot_search, warc_fixity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post post-{n}"><h2>Head {n}</h2><p>Fish &amp; chips,\n <b>caf&eacute;</b>s and a longer text of words {n}.<p>Second<br>part of it, also long enough.
<div class="ad">Buy now</div><script>var x = "</p>";</script></div>
<aside>More</aside><div id="comments"><p>First reader comment that is rather long, longer than the article's own text, {n} times.</p></div>
<form><p>Search</p></form><footer>&copy; 2025</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(n, f"http://Host.example/{n}", PAGE.format(n=n)) for n in range(5)]
    rows += [(10, None, None), (11, "nonsense", ""), (12, "http://other.example/", "plain   text <b>on")]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for n in range(5):
        assert found[n] == f"Head {n} Fish & chips, cafés and a longer text of words {n}. Second part of it, also long enough."
    assert (found[10], found[11], found[12]) == ("", "", "plain text on")


def test_whole_articles_of_a_host_with_several_templates(spark):
    body = "A long article with many words in it. " * 20
    menu = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'
    pages = {
        **{n: (f'<body>{menu}<div class="body"><p>{body}{n}</p></div></body>', f"{body}{n}") for n in range(5)},
        10: (f'<body>{menu}<div class="post"><h1>Head</h1><div>Lead.</div><div class="body"><p>{body}</p></div></div></body>', f"Head Lead. {body.strip()}"),
        11: (f'<body>{menu}<h1><a href="/11">Head</a></h1><div class="body"><p>A box.</p></div><section><p>{body}</p></section></body>', None),
    }
    rows = [(n, f"http://host.example/{n}", page) for n, (page, _) in pages.items()]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {n: found[n] for n in pages if n != 11} == {n: text for n, (_, text) in pages.items() if n != 11}
    assert found[11].endswith(f"Head A box. {body.strip()}")


def main_text(page):
    return page_text.main_text(page_text.page_blocks(page), "")


@pytest.mark.parametrize(
    "page",
    [
        '<html class="no-sidebar with-banner"><body><p>The whole article.</p></body></html>',
        '<body class="no-sidebar"><p>The whole article.</p></body>',
        '<body class="has-header-image has-sidebar search"><p>The whole article.</p></body>',
        '<main class="main sidebar-left"><p>The whole article.</p></main>',
        '<div class="sidebar-left"><main><p>The whole article.</p></main></div>',
        '<article class="post comments-open"><p>The whole article.</p></article>',
        '<div class="post comments-open layout-no-sidebar"><p>The whole article.</p></div>',
        '<article><header class="entry-header"><h1>The whole</h1></header><p>article.</p></article>',
        '<div class="post"><div class="post-header"><h1>The whole</h1></div><p>article.</p></div>',
    ],
)
def test_names_of_the_layout_do_not_hide_the_article(page):
    aside = '<div class="sidebar">Side</div><div class="comments"><article class="comment">Reply</article></div>'
    assert main_text(page) == main_text(page + aside) == "The whole article."


ARTICLE = "A whole article with enough words to be one. " * 3


@pytest.mark.parametrize("name", ["elementor-widget-container", "ad-free", "page-header-fixed", "content widget-area"])
def test_wrappers_with_side_words_keep_the_article(name):
    page = f'<body><div class="ad">Buy</div><div class="{name}"><p>{ARTICLE}</p></div></body>'
    assert main_text(page) == ARTICLE.strip()


def test_notices_and_adverts_are_left_out():
    """Boxes made up for the test."""
    for box in ('<p class="advert">Buy now.</p>', '<p class="cookie-notice">We use them.</p>', "<div>We use cookies.</div>", "<div><p>Get our newsletter!</p></div>"):
        assert main_text(f"<body>{box}<div><h1>Head</h1><p>{ARTICLE}</p></div>{box}</body>") == f"Head {ARTICLE.strip()}"


def test_a_form_around_the_page_keeps_the_article():
    assert main_text(f"<body><form><div><p>{ARTICLE * 3}</p></div></form><footer>Foot</footer></body>") == (ARTICLE * 3).strip()


def test_quotes_in_tags_follow_the_rules_of_html():
    page = """<p>One.</p><a title=Bob's href="/x">Two</a> <p class="a"">Three isn't lost.</p><p title='>'>Four.</p>"""
    assert main_text(page) == "One. Two Three isn't lost. Four."


@pytest.mark.parametrize("piece", ["<svg ", "<svg>", '<p title="', "<p title='x", "<!--", "<button>", "<a b=", "<script", "</", "<div "])
def test_broken_pages_take_no_longer(piece):
    start = time.perf_counter()
    page_text.page_blocks("<p>Text</p>" + piece * (500_000 // len(piece)))
    assert time.perf_counter() - start < 10


def test_the_host_removes_what_lies_outside_its_path(spark):
    page = "<body><div class='post'><p>{0}{1}</p></div>{2}</body>"
    rows = [(n, f"http://host.example/{n}", page.format(ARTICLE, n, "<div><p>Only here: an extra box.</p></div>" if n == 3 else "")) for n in range(6)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {n: f"{ARTICLE}{n}" for n in range(6)}


@pytest.mark.parametrize(
    "icon",
    [
        '<svg class="icon"/>',
        '<svg data-a="1>0" />',
        "<svg><path d=''/>",
        "<svg><title>Icon</title><path/></svg>",
        "<button>Menu",
        "<button><div>Menu</div></button>",
        "<select><option>One<option>Two",
        '<object data="film">Film',
    ],
)
def test_icons_and_controls_do_not_swallow_the_article(icon):
    page = f"<body><div>{icon}</div><p>The whole</p><p>article.</p><div>{icon}</div><p>Its end.</p><button>Send</button><svg></svg></body>"
    assert main_text(page) == "The whole article. Its end."
    assert main_text('<p>The <svg width="1"/>whole article.</p>') == "The whole article."


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 100)
    random = np.random.default_rng(1)
    vectors = np.floor(random.normal(0, 40, (700, 16)))
    vectors[100:200] = vectors[0]  # ties
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (1003, [float("inf")] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>").select("vec_id", pivot_search.quantize(F.col("embedding")).alias("vector"))
    found: dict[int, list] = {}
    for r in pivot_search.top_inner_products(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 700, 50))
    for q, rows in found.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert rows == [(n, i, int(scores[i])) for n, i in enumerate(best, 1)]
    assert pivot_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_audit_finds_damaged_records(spark, tmp_path):
    def write(name, bodies):
        records = [(i, f"WARC/1.0\r\nWARC-Record-ID: <r:{i}>\r\nContent-Length: {len(b)}\r\n\r\n{b}") for i, b in bodies.items()]
        frame = spark.createDataFrame(records, "i int, value string").coalesce(1).orderBy("i").select("value")
        frame.coalesce(1).write.option("lineSep", warc_fixity.RECORD_END).text(str(tmp_path / name))
        return warc_fixity.read_records(spark, str(tmp_path / name)).withColumn("file", F.lit("f"))

    bodies = {i: f"page {i} " * 2000 for i in range(60)}
    whole = write("first", bodies)
    assert [r.offset for r in whole.orderBy("offset").limit(2).collect()][0] == 0
    assert warc_fixity.audit(whole, write("same", bodies)).count() == 0
    damaged = {**bodies, 7: bodies[7].replace("g", "q", 1), 40: bodies[40].replace("p", "b")}
    del damaged[59]
    found = {(r.record_id, r.state) for r in warc_fixity.audit(whole, write("second", damaged)).collect()}
    assert found == {("<r:7>", "changed"), ("<r:40>", "changed"), ("<r:59>", "missing")}


def test_record_id_after_a_very_long_address(spark, tmp_path):
    head = f"WARC/1.0\r\nWARC-Target-URI: http://host.example/{'a' * 9000}\r\n"
    records = [f"{head}WARC-Record-ID: <r:1>\r\n\r\npage", f"{head}Content-Length: 22\r\n\r\nWARC-Record-ID: <r:2>\r\n"]
    (tmp_path / "a.warc").write_bytes("".join(r + warc_fixity.RECORD_END for r in records).encode())
    found = warc_fixity.read_records(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r.record_id for r in found] == ["<r:1>", None]


def test_offsets_in_a_file_read_in_parts(spark, tmp_path):
    records = [f"WARC/1.{i % 2}\r\nWARC-Record-ID: <r:{i}>\r\n\r\n{'x' * (i * 37 % 500)}{warc_fixity.RECORD_END}" for i in range(300)]
    (tmp_path / "a.warc").write_bytes("".join(records).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = warc_fixity.read_records(spark, str(tmp_path))
        found = [(r.offset, r.length, r.record_id) for r in read.orderBy("offset").collect()]
        plan = read._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [(sum(map(len, records[:i])), len(r), f"<r:{i}>") for i, r in enumerate(records)]
    assert "place#" in plan and not re.search(r"part#\w+ ASC[^\]]*place#", plan)  # no task orders all records of a file
