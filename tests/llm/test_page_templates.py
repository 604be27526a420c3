"""Page text on made-up pages: markup in odd forms, names of elements, and hosts whose pages repeat one another."""

from __future__ import annotations

import pytest

from kestrel.llm import html_extraction


@pytest.mark.parametrize("html,text", [
    ('<article><section id="search-for-life"><p>A</section><section id="related-work">B</section></article>', "A\nB"),
    ('<article><div class="article-header"><h1>Title</h1></div><p>x</article>', "Title\nx"),
    ('<p>a</p><svg viewBox="0 0 1 1"/><p>b', "a\nb"),
    ("<p>a</p><datalist><option>x</datalist><p>b</p>", "a\nb"),
    ('<p>a <a href="x"">link</a> b "quoted" c</p>', 'a link b "quoted" c'),
    ('<p class="notice">We use cookies</p><p>text</p>', "text"),
    ('<p class=notice>one<p>two<div>three', "two\nthree"),
    ('<p>text <span class="ad">buy <span>me</span> now</span> more</p>', "text more"),
    ('<div class="cookie-banner"><p>c</div><div class="site-header">h</div><ol class="comment-list"><li>c</ol>y', "y"),
])
def test_one_page(html, text):
    assert "\n".join(block for _, block in html_extraction.page_blocks(html)) == text


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, f"https://host.example/{i}", html) for i, html in enumerate(pages)],
                                  "page_id bigint, url string, html string")
    return [r.text for r in html_extraction.extract_text(frame).orderBy("page_id").collect()]


ARTICLE = "<h1>Storm over the bay</h1><p>The long report that was sent to every paper.</p><p>Updated {}</p>"


@pytest.mark.parametrize("n", [9, 12, 30])
def test_copied_articles_are_no_template(spark, n):
    own = [f"<h1>Other {i}</h1><p>Another text with number {i}</p>" for i in range(n // 3)]
    copies = [ARTICLE.format(i) for i in range(n - len(own))]
    got = _texts(spark, [f"<article>{a}<p>Write to us</p></article>" for a in copies + own])
    assert got[0] == "Storm over the bay\nThe long report that was sent to every paper.\nUpdated 0"
    assert got[-1] == f"Other {len(own) - 1}\nAnother text with number {len(own) - 1}"


def test_a_host_of_copies_keeps_its_text(spark):
    got = _texts(spark, [f"<article>{ARTICLE.format(i)}</article>" for i in range(12)])
    assert got[3] == "Storm over the bay\nThe long report that was sent to every paper.\nUpdated 3"


def test_template_of_a_slot_that_few_pages_have(spark):
    # A fifth of the pages are products, and all of these end with the same line.
    product = "<div class='product'><p>A fine thing with the number {0} on it</p><p>Free delivery</p></div>"
    pages = [product.format(i) if i % 5 == 0 else f"<div><p>Story number {i} of this host</p></div>" for i in range(40)]
    got = _texts(spark, pages)
    assert got[0] == "A fine thing with the number 0 on it" and got[1] == "Story number 1 of this host"


def test_few_pages_prove_nothing(spark):
    assert _texts(spark, ["<p>Same line</p><p>Own words of page one</p>", "<p>Same line</p><p>Own words of page two</p>"]) == [
        "Same line\nOwn words of page one", "Same line\nOwn words of page two"]
    assert _texts(spark, []) == []
