"""Main text of web pages: pages made up for the tests, and a round trip of built pages."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.main_text import extracted, main_text

LONG = "It was one of the days on which they had to go to the town for the papers that she would need there."
MARKED = f"""<!DOCTYPE html><html lang=en><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h2>The Daily</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookieNotice">We use cookies.</div>
<div class=sidebar-layout><article><header><h1>Title &amp; more</h1></header><p>{LONG}<br>Next&nbsp;line.<p class="ad">Buy!
<p>Short.<ul><li><a href=1>Other story</a><li>A point</ul><form>Name <input></form><aside>Aside</aside>
<script>var t = "</p><p>no";</script><p>See <a href=2>this</a>.</p>&lt;end&gt;<section id=comments><article>Great!</article></section></article></div>
<footer>&copy; us</footer>"""


def test_marked_article():
    assert main_text(MARKED).split("\n") == ["Title & more", LONG + " Next line.", "Short.", "A point", "See this.", "<end>"]


def test_blocks_without_markup_take_their_neighbours_label():
    page = f"""<html lang=en><div>Zip Zap Zop</div><div>{'Item price colour size ' * 6}</div><div>More</div>
    <div>{'Stock brand model code ' * 6}</div><h2>Heading</h2><p>{LONG}</p><p>Short one.</p><p>{LONG}</p>"""
    assert main_text(page).split("\n") == ["Heading", LONG, "Short one.", LONG]


def test_odd_pages():
    assert [main_text(p) for p in (None, "", "plain words", "<p>One<p>Two", "<p>Cut <b", "<!-- x", "</div></p>a<br><br>b")] == \
        ["", "", "plain words", "One\nTwo", "Cut", "", "a\nb"]
    assert main_text("<article>" + "<b>" * 20_000 + "deep") == "deep"
    assert main_text("<article><p>" + LONG * 20_000) == LONG * 20_000


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cc"]), min_size=1).map(lambda t: " ".join(t.split())).filter(bool), min_size=1))
def test_paragraphs_come_back(paragraphs):
    page = "<nav><a>Menu</a></nav><article>" + "".join(f"<p>{html.escape(p)}</p>" for p in paragraphs) + "</article><footer>End</footer>"
    assert main_text(page) == "\n".join(paragraphs)


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", MARKED, "x"), (1, None, None, "y"), (None, "v", "<p>é</p>", "z")],
                                  "page_id long, url string, html string, text string")
    rows = sorted(map(tuple, extracted(pages).collect()), key=str)
    assert rows == sorted([(1, "u", main_text(MARKED), len(main_text(MARKED))), (1, None, "", 0), (None, "v", "é", 1)], key=str)
    assert extracted(pages.limit(0)).count() == 0
