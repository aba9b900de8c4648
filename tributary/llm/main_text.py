"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks: paragraphs, headings, list items and whatever else begins
a line. The first pass decides what it can. Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are known by their element, role or class names, and
lists of links by their share of linked text; they are dropped. Of the rest, long blocks
with the usual share of the language's stop words are text, long ones without are not.
Short blocks say too little. In the second pass they take the label of the nearest
decided block; a heading looks at what follows it first.

Where a page marks its article, only blocks inside it count, and long ones are text
whatever their words are. A page of short blocks alone is text.

Character references are decoded, white space in a block becomes one blank, and blocks
are joined by line breaks in page order. A null or empty page has an empty text. Every
row gives one row, whatever its ids; very long pages are read whole. An empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.segmentation import blocks as ranges

LONG = 70                # characters from which a block can be judged by its words
STOP_SHARE = 0.15        # share of stop words in running text
LINK_SHARE = 0.5

STOP_WORDS = {lang: frozenset(words.split()) for lang, words in {
    "en": "a about after all also an and any are as at be been but by can could for from had has have he her his i if in into is it "
          "its more no not of on one or other our out she so some than that the their them there they this to up was we were what "
          "when which who will with would you your",
    "de": "aber als am an auch auf aus bei bis das dass dem den der des die doch durch ein eine einem einen einer eines er es für "
          "hat ich ihr im in ist kann mit nach nicht noch nur oder sein sich sie sind so über um und von vor war was werden wie wir "
          "wird zu zum zur",
    "fr": "au aux avec ce ces cette comme dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ont ou où "
          "par pas plus pour qu que qui sa se ses si son sont sur un une vous y à été être",
    "es": "a al como con de del desde donde el ella en entre era es esta este está están fue ha hasta hay la las le les lo los más "
          "me muy no o para pero por que se ser si sin sobre son su sus también un una uno y ya",
    "it": "a al alla anche che chi ci come con da dal dalla dei del della di e è gli ha hanno i il in io la le lo ma nel nella non o "
          "per più quando questo se si sono su sua suo tra un una uno",
    "pt": "a ao aos as até com como da das de do dos e ela ele em entre era essa esse esta este foi há isso já mais mas na nas não "
          "no nos o os ou para pela pelo por que se sem ser seu sua são também um uma",
    "nl": "aan al als bij daar dan dat de der deze die dit door een en er geen had heeft het hij ik in is je kan maar meer met naar "
          "niet nog of om onder ook op over te tot uit van voor was wat we werd wie wordt ze zich zij zijn",
}.items()}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BREAKING = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead title tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
UNSEEN = frozenset("audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split())
ASIDE = frozenset("aside dialog footer form menu nav".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Parts of class names and ids, by what they hold.
READERS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
FURNITURE = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination paywall
    popup promo promotion promoted recommended related share sharing sidebar signup skip social sponsor sponsored subscribe subscription
    teaser toolbar widget""".split())
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")     # where a page breaks off
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "head": (), "body": ("head",)}
HOLDERS = frozenset("ul ol menu dl table select".split())


@dataclass
class Block:
    text: str
    linked: float        # share of linked characters
    within: str          # "article", "main" or ""
    tag: str


class Page(HTMLParser):
    """Cuts a page into blocks, without those that its markup shows to be furniture."""

    def __init__(self) -> None:
        super().__init__()
        self.found: list[Block] = []
        self.lang = ""
        self.open: list[tuple] = []      # tag, and the state outside it
        self.count = Counter()
        # 0 in the text, 1 in furniture that an article inside it overrules, 2 in furniture
        self.dropped, self.within, self.tag = 0, "", ""
        self.parts: list[str] = []
        self.linked = 0
        self.break_before = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.linked / len(text), self.within, self.tag))
        self.parts, self.linked, self.break_before = [], 0, False

    def _close(self, tag: str) -> None:
        while True:
            ended, self.dropped, self.within, self.tag = self.open.pop()
            self.count[ended] -= 1
            if ended == tag:
                return

    def _innermost(self, tags) -> str | None:
        """The innermost open element of ``tags`` in the same list or table."""
        for tag, *_ in reversed(self.open):
            if tag in tags:
                return tag
            if tag in HOLDERS:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BREAKING:
            self.flush()
            if self.count["p"]:
                self._close("p")
        if tag == "br":
            if self.break_before:
                self.flush()
            self.parts.append(" ")
            self.break_before = True
        if tag in VOID:
            return
        if tag in ENDED_BY and any(map(self.count.__getitem__, ENDED_BY[tag])) and (ended := self._innermost(ENDED_BY[tag])):
            self._close(ended)
        self.open.append((tag, self.dropped, self.within, self.tag))
        self.count[tag] += 1
        if tag in BREAKING:
            self.tag = tag
        given = dict(attrs)
        if tag == "html":
            self.lang = (given.get("lang") or "")[:2].lower()
        elif tag != "body":
            self._enter(tag, given)

    def _enter(self, tag: str, given: dict) -> None:
        names = {part.lower() for k in ("class", "id") for part in NAME_PART.findall(given.get(k) or "")} if given else ()
        role = (given.get("role") or "").lower()
        marked = tag if tag in ("article", "main") else "article" if "articleBody" in (given.get("itemprop") or "") else \
            "main" if role == "main" else ""
        if tag in UNSEEN or tag in ASIDE or role in ROLES or "hidden" in given or not READERS.isdisjoint(names):
            self.dropped = 2
        elif marked:
            self.dropped = 2 if self.dropped == 2 else 0
            self.within = "article" if self.within == "article" else marked
        elif tag == "header" and not self.within or tag not in HEADINGS and not FURNITURE.isdisjoint(names):
            self.dropped = max(self.dropped, 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKING:
            self.flush()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.dropped:
            return
        self.parts.append(data)
        if self.break_before and not data.isspace():
            self.break_before = False
        if self.count["a"]:
            self.linked += len(data.strip())


def first_pass(block: Block, stop_words: frozenset | None) -> bool | None:
    """Whether a block is text by its own words; null where it is too short to tell."""
    if len(block.text) < LONG:
        return None
    if block.within or stop_words is None:
        return True
    words = re.findall(r"\w+", block.text.lower())
    return sum(w in stop_words for w in words) >= STOP_SHARE * len(words)


def second_pass(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one: of two equally near, what follows."""
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = i if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = i if labels[i] is not None else last
        after.append(last)
    after.reverse()
    out = []
    for i, (a, b) in enumerate(zip(before, after)):
        if a is None and b is None:
            out.append(True)
        else:
            following = a is None or b is not None and (headings[i] or b - i <= i - a)
            out.append(labels[b if following else a])
    return out


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line."""
    page = Page()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.flush()
    found = page.found
    for within in ("article", "main"):
        if inside := [b for b in found if b.within == within]:
            found = inside
            break
    found = [b for b in found if b.linked <= LINK_SHARE or b.within and b.tag not in ("li", "td", "dd", "ul")]
    stop_words = STOP_WORDS.get(page.lang) if page.lang else frozenset().union(*STOP_WORDS.values())
    labels = second_pass([first_pass(b, stop_words) for b in found], [b.tag in HEADINGS for b in found])
    return "\n".join(b.text for b, kept in zip(found, labels) if kept)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            html = batch.column(2).to_pylist()
            for i, j in ranges(html):
                texts = list(map(main_text, html[i:j]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), pa.array(texts, pa.string()),
                     pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
