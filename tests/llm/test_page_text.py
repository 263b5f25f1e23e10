"""Main text of pages: composed pages the trees never saw, and odd pages."""

import random

import pytest

from fleetstream.llm import html_text


@pytest.fixture(scope="module")
def trees(spark):
    return html_text.train(spark)


def test_main_text_of_unseen_pages(spark, trees):
    rnd = random.Random(99)
    right = 0
    for _ in range(100):
        page = html_text.parse(html_text.training_page(rnd))
        want = html_text.main_text(page, [bool(y) for y in html_text.labels(page)])
        got = html_text.main_text(page, html_text.choose(page, trees.margin(html_text.features(page))))
        right += got == want != ""
    assert right >= 90


def test_odd_pages(spark, trees):
    # made-up pages for the test
    article = ("<html><body><nav><a href='#'>Home</a></nav><article class='post'><h1>A &amp; B</h1>"
               "<p>Some  text\n that <b>goes</b> on for a while, as articles do.<p>Caf&eacute;<script>x()</script>"
               "</article><footer>Copyright</footer></body></html>")
    rows = [(1, None, "old"), (2, "", "old"), (3, "<", "old"), (4, article, "old"), (4, article, "old"),
            (5, "<nav><a href='#'>Home</a></nav>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [(r.page_id, r.text) for r in html_text.with_main_text(pages, trees).collect()]
    text = "A & B\nSome text that goes on for a while, as articles do.\nCafé"
    assert sorted(got)[:2] == [(1, ""), (2, "")]
    assert [t for k, t in got if k == 4] == [text, text]
    assert [t for k, t in got if k == 5] == [""]
    assert html_text.with_main_text(pages.limit(0), trees).count() == 0
