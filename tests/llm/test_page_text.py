"""Main text of pages made up for the tests."""

import itertools
import random
import time
from collections import Counter

from capsheet.llm.page_text import Page, extract_text


def test_article_text_stays_whatever_its_ids_and_titles_say():
    page = """<article><h2 id="related-work">Related work</h2><p title="the hidden cost">Costs</p><h3 id=search>Search</h3>
        <p id="share-prices" data-role="banner">Prices</p><div title="class=ad">Plain</div>
        <p hidden>a</p><p aria-hidden="true">b</p><p style="display: none">c</p><p class="ad">d</p><div id="comments">e</div></article>"""
    assert Page(page).main_text(set()) == "Related work\nCosts\nSearch\nPrices\nPlain"


def test_a_section_notice_goes_from_large_hosts_too(spark):
    notice = "<div>Winter sale in this section</div>"
    pages = [(f"http://a.example/{k}", f"<body>{notice if k < 6 else ''}<div>Story {k} of many</div><p>It goes on and on, {k} times</p></body>") for k in range(80)]
    found = {r.url: r.text for r in extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert found == {f"http://a.example/{k}": f"Story {k} of many\nIt goes on and on, {k} times" for k in range(80)}


def test_inline_elements_and_sections_of_an_article_stay_whatever_their_class():
    page = """<article><p>See the <a class="search-link">full report</a> on <span class="social">social</span> care.</p>
        <section class="related-work">Earlier studies</section><div class="share-buttons">Share</div><section class="related posts">More</section></article>"""
    assert Page(page).main_text(set()) == "See the full report on social care.\nEarlier studies"


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        began = time.process_time()
        assert Page("<div>" * depth + "x").main_text(set()) == "x"
        return time.process_time() - began
    seconds(100)
    assert seconds(40_000) < 20 * max(seconds(4_000), 0.02)


def test_templates_equal_a_count_of_every_block(spark):
    """On sites without articles, blocks of five pages and more of a host go."""
    rng = random.Random(3)
    own = itertools.count()
    sites = {f"http://{h}.example": [f"Block {h} {k} that some pages have" for k in range(8)] for h in "abc"}
    pages = []
    for host, blocks in sites.items():
        for k in range(12):
            story = f"Story {next(own)} " + "of many words " * 40
            pages.append((f"{host}/{k}", [*(b for b in blocks if rng.random() < 0.45), story]))
    count = Counter((url.rsplit("/", 1)[0], b) for url, blocks in pages for b in blocks)
    assert {n >= 5 for n in count.values()} == {True, False}
    rows = [(url, "<body>" + "".join(f"<div>{b}</div>" for b in blocks) + "</body>") for url, blocks in pages]
    found = {r.url: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found == {url: "\n".join(b.strip() for b in blocks if count[url.rsplit("/", 1)[0], b] < 5) for url, blocks in pages}
