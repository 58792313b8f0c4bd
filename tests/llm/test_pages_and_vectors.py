"""Main text of pages made up for the test, and exact search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm.exact_topk import quantised, top_products
from ratecraft.llm import exact_topk, html_wrappers
from ratecraft.llm.html_wrappers import extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
{open}<h1>Head&amp;ing {n}</h1><p>First  <b>bo</b>ld<br>line.<p>Second &lt;one&gt;.</p><script>x()</script>
<div class="comments"><p>Nice!</p></div>{close}<footer>&copy; site</footer></body></html>"""


def test_main_text_of_made_up_pages(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.format(n=i, open="<article>", close="</article>")) for i in range(5)]
    pages += [(10 + i, f"http://b.example/{i}", PAGE.format(n=i, open="<div id=text>", close="</div>")) for i in range(3)]
    expected = {i: f"Head&ing {i % 10} First bold line. Second <one>." for i, _, _ in pages}
    pages += [(20, None, None), (21, None, ""), (22, "https://a.example/x", "<article><p>Cut off &amp"), (23, "x", "plain")]
    expected |= {20: "", 21: "", 22: "Cut off &", 23: "plain"}
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    assert {r.page_id: r.text for r in extract_main_text(docs).collect()} == expected
    assert extract_main_text(docs.limit(0)).count() == 0


def test_classes_of_the_whole_page_hide_no_text(spark):
    pages = [(1, '<body class="has-sidebar"><nav>Menu</nav><article class="post comments-open"><p>Text.</article></body>'),
             (2, '<body><nav>Menu</nav><div class="with social"><p>All the text.</p><div class="ad">Buy</div></div></body>')]
    docs = spark.createDataFrame([(i, f"https://{i}.example/", t) for i, t in pages], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(docs).collect()} == {1: "Text.", 2: "All the text."}


def test_an_empty_last_page_leaves_the_wrapper(spark):
    page = "<body><div>Site title</div><article><p>Text {}.</p></article></body>"
    pages = [(i, "https://a.example/", page.format(i)) for i in range(3)] + [(3, "https://a.example/", None)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.text for r in extract_main_text(docs).collect()} == {
        0: "Text 0.", 1: "Text 1.", 2: "Text 2.", 3: ""}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 24)) * rng.choice([0.1, 1, 5], size=(700, 1))
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(800, None), (801, [1.0, None]), (802, [float("nan")] * 24), (803, [float("inf")] * 24), (804, []), (None, [1.0])]
    table = spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<double>")
    found = top_products(table.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0)
    scores = np.floor(vectors * 256).astype(int) @ np.floor(vectors * 256).astype(int).T
    expected = []
    for q in range(0, 700, 50):
        others = sorted((-scores[q, c], c) for c in range(700) if c != q)[:5]
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(others, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert top_products(table.limit(0).select("vec_id", F.lit(None).cast("array<long>").alias("vector")), F.lit(True)).count() == 0


def test_blocks_of_short_vectors_do_not_meet_the_queries(spark, monkeypatch):
    """Nine tenths of the vectors are too short to be among the best of any query."""
    monkeypatch.setattr(exact_topk, "BUCKET_ROWS", 100)
    counted, real = [], exact_topk.meetings

    def counting(queries, candidates):
        found = real(queries, candidates)
        counted.append((found.count(), queries.count() * candidates.count()))
        return found

    monkeypatch.setattr(exact_topk, "meetings", counting)
    rng = np.random.default_rng(8)
    vectors = (np.abs(rng.normal(size=(2000, 8))) * np.where(np.arange(2000) % 10 == 0, 1000, 20)[:, None]).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table, F.col("vec_id") % 50 == 0).collect()}
    scores = vectors @ vectors.T
    for q in range(0, 2000, 50):
        best = sorted((-scores[q, c], c) for c in range(2000) if c != q)[:5]
        assert [found[q, rank] for rank in range(1, 6)] == [(c, -s) for s, c in best]
    (first, all_first), (met, all_) = counted
    assert first == all_first > 0 and met < all_ / 3


@pytest.mark.parametrize("page, expected", [
    ("<p>One.</p><svg-icon></svg-icon><p>Two.</p>", "One. Two."),
    ('<p>One.</p><svg class="i"/><p>Two.</p>', "One. Two."),
    ('<article><h2 id="related-work">Related work</h2><p id="share">Text.</p></article>', "Related work Text."),
    ("<header>Site</header><p>Short.</p>", "Short."),
    ("<article><header><h1>Title</h1></header><p>Text.</p></article>", "Title Text."),
    ("<head><title>T</title><body><p>Head left open.</p></body>", "Head left open."),
    ("<p>A</b> b</p></div></p><p>c", "A b c"),
    ("<nav><p>All is menu</p></nav>", "All is menu"),
    ("<div>" * 5000 + "Deep." + "</div>" * 5000 + "<p>After.", "Deep. After."),
    ("<article>" + "<div>" * 300 + "Deep.<nav>Menu</nav>" + "</div>" * 300 + "</article>", "Deep."),
    ("<p>word</p>" * 20000, " ".join(["word"] * 20000)),
])
def test_single_pages(spark, page, expected):
    docs = spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(docs).collect()] == [expected]


@pytest.mark.parametrize("limit", [html_wrappers.BROADCAST_BYTES, 0])
def test_lines_that_all_pages_of_a_site_share_go(spark, monkeypatch, limit):
    monkeypatch.setattr(html_wrappers, "BROADCAST_BYTES", limit)
    page = "<article><h1>Title {}</h1><p>Text {}.</p><p>Follow us</p></article>"
    pages = [(i, "https://a.example/", page.format(i, i)) for i in range(30)]
    pages += [(100 + i, "https://same.example/", "<article><p>Always this.</p></article>") for i in range(30)]
    pages += [(200 + i, "https://small.example/", page.format(i, i)) for i in range(3)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    assert found == {i: f"Title {i} Text {i}." for i in range(30)} | {100 + i: "Always this." for i in range(30)} | {
        200 + i: f"Title {i} Text {i}. Follow us" for i in range(3)}


def test_wrappers_of_unlike_pages_stay_small():
    rng, wrapper = np.random.default_rng(1), []
    for _ in range(300):
        names = rng.choice(["div", "p", "h2", "ul", "table", "section"], 60)
        page = html_wrappers.structure("".join(f"<{n}>x</{n}>" for n in names))
        wrapper = html_wrappers.aligned(wrapper, page) if wrapper else page
    assert len(wrapper) <= html_wrappers.WIDEST
