"""Broken, very long and oddly named pages, all made up for the tests."""

import time

import pytest
from ledgerline.llm import wrappers

NAMES = "page_id long, url string, html string, text string, host string, template string"


def article(body: str) -> str:
    return f"<html><body><article><p>Start.</p>{body}<p>End.</p></article></body></html>"


def text_of(page: str) -> str:
    return wrappers.extract(page, wrappers.json.dumps(wrappers.page_wrapper(page)))


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a '", '<a "x>y" ', "<a href='x>don't ", "<b>", "<b><hr>", "</i><b>", '<div class="comment">x</div>', "<!-", "<script>", "&amp"],
)
def test_time_grows_with_the_page(piece):
    page = article(piece * (600_000 // len(piece)))
    start = time.process_time()
    text_of(page)
    assert time.process_time() - start < 30


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p><a href='x>link</a> and more</p>", "link and more"),
        ("<p><a href='x>link</a> and don't stop</p>", "link and don't stop"),
        ("""<p><a title="a > b" href='c>d'>link</a></p>""", "link"),
        ("<p title=don't>it isn't</p>", "it isn't"),
        ("<p>1 < 2 and 3 > 2</p>", "1 < 2 and 3 > 2"),
    ],
)
def test_tags_leave_no_markup(markup, text):
    assert text_of(article(markup)) == f"Start.\n{text}\nEnd."


def test_a_page_cut_inside_a_tag():
    assert text_of('<article><p>all of it</p><p>last <a href="x') == "all of it\nlast"


def test_sections_of_an_article_stay_and_link_lists_go():
    section = '<section class="related-work"><h2>Related work</h2><p>Others tried <a href="x">this</a> before.</p></section>'
    links = '<div class="related-posts"><a href="y">Read this next</a></div><div class="comments"><p>Nice!</p></div>'
    assert text_of(article(section + links)) == "Start.\nRelated work\nOthers tried this before.\nEnd."


def test_only_the_wrapper_tells_menu_and_text_apart(spark):
    """No tag or name says where the article is; what all pages of the host share isn't part of it."""
    page = "<html><body><div class=x1><div>Shop Cart Help</div><div>Story {0} begins.</div><div>Then {0} ends.</div><div>All rights kept</div></div></body></html>"
    rows = [(i, f"http://plain.example/{i}", page.format(i), "x", "x", "x") for i in range(8)]
    rows += [(8, None, None, None, None, None), (9, "http://plain.example/9", "", None, None, None), rows[0]]
    found = wrappers.extract_articles(spark.createDataFrame(rows, NAMES)).collect()
    expected = [(i, f"Story {i} begins.\nThen {i} ends.") for i in range(8)]
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted([*expected, (8, ""), (9, ""), expected[0]])


def test_an_empty_table(spark):
    assert wrappers.extract_articles(spark.createDataFrame([], NAMES)).collect() == []
