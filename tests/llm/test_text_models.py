"""Toxicity and language models by held-out accuracy, page texts by made-up pages."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import language_id, toxicity
from cardwatch.llm.language_id import letters_of
from cardwatch.llm.page_text import common_lines, extracted, page_lines


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_held_out(spark, larger):
    got = toxicity.document_toxicity(spark, larger)
    labels = spark.read.parquet(os.path.join(larger, "labels.parquet"))
    rows = got.join(labels, "doc_id").where("held_out").select("toxic", "predicted", "score").collect()
    assert got.count() == got.where("score BETWEEN 0 AND 1").count() == 10_000
    assert sum(r.toxic == r.predicted for r in rows) / len(rows) > 0.95
    found = [r.predicted for r in rows if r.toxic == 1]
    assert sum(found) / len(found) > 0.8


def test_toxicity_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    for model in (toxicity.learned(odd_docs, labels), toxicity.learned(odd_docs, labels.where("toxic = 0")),
                  toxicity.learned(no_docs, labels)):
        got = toxicity.scored(odd_docs, model)
        assert got.count() == got.where("score BETWEEN 0 AND 1 AND predicted IN (0, 1)").count() == odd_docs.count()
        assert toxicity.scored(no_docs, model).count() == 0
        assert toxicity.without_toxic(odd_docs, model).columns == odd_docs.columns


def test_languages_held_out(spark, larger):
    got = language_id.document_languages(spark, larger)
    lang = spark.read.parquet(os.path.join(larger, "documents.parquet")).select("doc_id", "lang")
    right = got.join(lang, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_spans(spark, odd_docs, no_docs):
    words = {"de": "der die und nicht schön über", "en": "the and with that this from", "el": "και το της είναι που με"}
    docs = spark.createDataFrame([(i, " ".join([t] * 5), la) for i, (la, t) in enumerate(words.items())] * 3, "doc_id long, text string, lang string")
    model = language_id.learned(docs)
    text = " ".join([words["de"]] * 3 + [words["en"]] * 3 + [words["el"]] * 3)
    assert [la for la, _ in language_id.language_spans(text, model)] == ["de", "en", "el"]
    assert " ".join(t for _, t in language_id.language_spans(text, model)) == text
    # made-up text with uneven white space and words without letters
    mixed = f"  12 {words['de']} " + f"{words['en']}\n\n " * 3 + f"{words['el']} 34 " * 2
    row = language_id.labelled(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first()
    assert [(s.lang, mixed[s.start:s.end].split()) for s in row.spans] == [
        (la, t.split()) for la, t in language_id.language_spans(mixed, model)]
    assert [s.lang for s in row.spans] == ["de", "en", "el"]
    assert [s.letters for s in row.spans] == [sum(map(str.isalpha, mixed[s.start:s.end])) for s in row.spans]
    assert (row.lang_pred, row.langs) == ("en", 3) and row.score == row.spans[1].letters / sum(s.letters for s in row.spans)
    for m in (model, language_id.learned(no_docs)):
        got = {r.doc_id: r.lang_pred for r in language_id.labelled(odd_docs, m).collect()}
        assert {got[i] for i in (200, 201, 202, 206)} == {"und"}
        assert language_id.labelled(no_docs, m).count() == 0


def test_more_than_128_languages():
    scores = np.zeros((6, 200), dtype=np.float32)
    scores[:3, 140], scores[3:, 199] = 50, 50
    assert language_id.spans([scores])[0].tolist() == [140] * 3 + [199] * 3


ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<article><h1>Title &amp; more</h1><p>First <b>bo</b>ld&nbsp;text<br>next<p>Second &lt;one&gt;<div class="share-buttons">Share</div>
<aside>Side</aside><script>var a = "</p>";</script><form><input>Send</form><section id="comments"><p>Great!</p></section></article>
<div class="cookie-notice">Cookies</div><footer>End</footer></body></html>"""


def _plain(body, menu="<div>Start</div><div>News of the day</div>", end="<div>All rights kept</div>"):
    return f"<html><body>{menu}{body}{end}</body></html>"


def test_pages(spark):
    long = "<p>" + "word " * 40
    pages = [(1, "http://a.example/x/1", ARTICLE), (2, "http://a.example/x/2", None), (3, None, ""), (4, None, "no markup"),
             (10, "http://b.example/n/1", _plain(long + "one</p><p>Common</p>")), (11, "http://b.example/n/2", _plain(long + "two</p>")),
             (12, "http://b.example/n/3", _plain(long + "three</p>")), (13, "http://c.example/", _plain("<p>Alone</p>")),
             (20, "http://d.example/1", _plain(long + "same</p>")), (21, "http://d.example/2", _plain(long + "same</p>"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1)).repartition(4)
    got = {r.page_id: r.text for r in extracted(df).collect()}
    words = " ".join(["word"] * 40)
    assert got[1] == "Title & more First bold text next Second <one>"
    assert got[2] == got[3] == "" and got[4] == "no markup"
    assert (got[10], got[11], got[12]) == (f"{words} one Common", f"{words} two", f"{words} three")
    assert got[13] == "Start News of the day Alone All rights kept"
    assert "same" in got[20] and "same" in got[21]
    assert extracted(df.where("page_id < 0")).count() == 0


def test_headings_named_like_menus_are_text():
    page = """<article><h2 id="related-work">Related work</h2><section id="search-methods"><p>Search</section>
    <section id="social-effects"><h3 id="comments">Comments</h3>Effects</section><p class="notice">Notice<p>After it
    <p class="ad-slot">Advert<ul><li>Item</ul><div class="relatedPosts">More</div></article>"""
    assert [t for t, _ in page_lines(page)] == ["Related work", "Search", "Comments", "Effects", "After it", "Item"]
    assert page_lines('<h2 id="related-work">Outside</h2><div id="related-work">Links</div>') == [("Outside", 1)]


@pytest.mark.parametrize("around", ['<div class="site has-sidebar">', '<div id="page-header-wrap">', '<div class="no-ads with-nav">'])
def test_articles_are_kept_in_any_wrapper(around):
    # a made-up page
    page = f"""{around}<p>Menu</p><article class="post"><p>Text</p><div class="user-comments"><p>Nice!</p></div>
               <ol class="commentlist"><li>Thanks</li></ol></article></div>"""
    assert [t for t, zone in page_lines(page) if zone == 2] == ["Text"]
    assert page_lines('<div class="related-posts"><article>Other story</article></div>') == []


def test_number_signs_are_no_letters():
    assert [letters_of(t) for t in ("½", "²x³", "٣", "Ⅷ", "Ünï-1")] == ["", "x", "", "", "ünï"]


def test_lines_and_alignment():
    assert page_lines("<p>a<p>b</b></i></p>c<unknown>d") == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(0, 12)), rng.integers(0, 5, rng.integers(0, 12))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = common_lines(a, b)
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(any(x == y for y in rest) for x in a[found])
