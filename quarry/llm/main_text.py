"""Main text of web pages: block rules in two passes.

A page is cut into blocks at block-level tags. The first pass labels a block
by its link density and length, which mean the same in every language; short
blocks without many links are left open and take the label of the nearest
decided block of the same region in the second pass.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import map_slices
from quarry.sources.staging import scan_table

#: Elements inside a line of text that never hold article text.
EMBEDDED_TAGS = frozenset("noscript template svg button select option iframe object".split())
#: Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("head nav header footer aside form dialog menu".split()) | EMBEDDED_TAGS
#: Words in a class, id or role that mark reader comments.
COMMENT_NAMES = frozenset("comment comments reply replies disqus".split())
#: Words in a class, id or role that mark other such regions.
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu"
    " breadcrumb breadcrumbs header masthead footer sidebar aside widget related cookie cookies consent notice"
    " notices popup modal newsletter subscribe signup login share sharing social complementary contentinfo"
    " pagination form".split()
)
#: Names with one of these words tell what an element's surroundings have or lack, as in "has-sidebar".
STATE_NAMES = frozenset("has have no not with without is hide free".split())
ARTICLE_TAGS = frozenset({"article", "main"})
BLOCK_TAGS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html"
    " li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | BOILERPLATE_TAGS - EMBEDDED_TAGS
LIST_TAGS = frozenset("ul ol dl menu table".split())
#: Parts of lists and tables; one ends when the next of its kind begins.
ITEM_KINDS = {
    "li": "item", "dt": "entry", "dd": "entry", "tr": "row", "td": "cell", "th": "cell",
    "thead": "rows", "tbody": "rows", "tfoot": "rows",
}
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Letters with their combining marks; those of Indic scripts would otherwise cut words.
WORD_PART = re.compile(r"(?:[^\W\d_][\u0300-\u036f\u0900-\u0dff]*)+")
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
NAME_PART = re.compile(r"[a-z]+")
TARGET = re.compile(r"\bhref\s*=", re.IGNORECASE)

MAX_LINK_DENSITY = 0.4
SHORT_WORDS = 8
#: An unspaced word has about this many letters.
UNSPACED_LETTERS = 2


@dataclass
class Block:
    text: str
    linked: int
    article: int  # 0: outside every article element, else the number of that element
    region: int  # 0: outside every region that looks like boilerplate, else the number of the innermost one
    listed: bool  # in a list or table


class Place(NamedTuple):
    """Where in the page's tree the text at hand lies."""

    article: int = 0
    region: int = 0
    hidden: bool = False
    link: bool = False
    block: int = 0  # depth of the innermost block element
    items: int = 0  # depth of the innermost list or table


def boilerplate_names(attributes: str) -> tuple[bool, bool]:
    """Whether class, id or role mark boilerplate, and whether they also hold other words and no mark of comments."""
    words, marked = set(), False
    for quoted, single, bare in NAMES.findall(attributes):
        for name in (quoted or single or bare).lower().split():
            parts = set(NAME_PART.findall(name))
            if STATE_NAMES.isdisjoint(parts):
                words |= parts
                marked = marked or not BOILERPLATE_NAMES.isdisjoint(parts)
    return marked, marked and COMMENT_NAMES.isdisjoint(words) and not words <= BOILERPLATE_NAMES


class PageReader:
    """Collects the text blocks of one page while its tags open and close elements.

    Elements whose end tag is missing end as in a browser: a paragraph where the
    next block begins, a list item, table part or link where the next one does,
    everything else with the element around it. The number of open elements of
    each kind is kept, so that reading takes time in proportion to the page.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.place = Place()
        self.opened: list[tuple[tuple[int, str], Place]] = []  # kind of each open element, and the place around it
        self.open_kinds: Counter[tuple[int, str]] = Counter()
        self.parts: list[str] = []
        self.linked = self.articles = self.regions = 0
        self.doubtful: set[int] = set()  # regions that may hold the article after all

    def kind(self, tag: str) -> tuple[int, str]:
        """What an end tag looks for: items in their list, inline elements in their block, others anywhere."""
        if tag in ITEM_KINDS:
            return self.place.items, ITEM_KINDS[tag]
        return (0, tag) if tag in BLOCK_TAGS else (self.place.block, tag)

    def add(self, piece: str) -> None:
        if not self.place.hidden:
            self.parts.append(piece)
            if self.place.link:
                self.linked += len(" ".join(unescape(piece).split()))

    def finish_block(self) -> None:
        if self.parts:
            if text := " ".join(unescape("".join(self.parts)).split()):
                place = self.place
                self.blocks.append(Block(text, self.linked, place.article, place.region, place.items > 0))
            self.parts.clear()
        self.linked = 0

    def close(self, kind: tuple[int, str]) -> None:
        """End the innermost open element of this kind and all inside it, if there is one."""
        found = not self.open_kinds[kind]
        while not found:
            last, self.place = self.opened.pop()
            self.open_kinds[last] -= 1
            found = last == kind

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.close((0, "p"))
            if tag != "head":
                self.close((0, "head"))
        kind = self.kind(tag)
        if tag in ITEM_KINDS or tag == "a":
            self.close(kind)
        around = self.place
        self.opened.append((kind, around))
        self.open_kinds[kind] += 1
        depth = len(self.opened)
        place = around
        if is_block:
            place = around._replace(block=depth, items=depth if tag in LIST_TAGS else around.items)
        elif tag == "a":
            place = around._replace(link=TARGET.search(attributes) is not None)
        named, doubtful = boilerplate_names(attributes) if attributes and tag not in ("html", "body") else (False, False)
        if around.hidden:
            pass
        elif tag in BOILERPLATE_TAGS and tag != "form" and not (tag == "header" and around.article) or named and not is_block:
            place = place._replace(hidden=True)
        elif named or tag == "form":
            self.regions += 1
            place = place._replace(region=self.regions)
            if doubtful:
                self.doubtful.add(self.regions)
        if tag in ARTICLE_TAGS and not place.hidden and not place.article:
            self.articles += 1
            place = place._replace(article=self.articles)
        if tag in ARTICLE_TAGS or tag == "h1":
            if not named:
                self.doubtful.add(place.region)
        self.place = place


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks outside boilerplate regions, in page order.

    A region that only its names or a form element mark is kept if it holds most of the
    page's text, a long block among it, while no long block lies outside such regions.
    """
    page, at = PageReader(), 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            page.add(html[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "br":
            page.add(" ")
            continue
        if tag in BLOCK_TAGS:
            page.finish_block()
        if not tag or tag in VOID_TAGS:
            continue
        if mark["close"]:
            page.close(page.kind(tag))
        else:
            page.open(tag, mark["attributes"])
    if at < len(html):
        page.add(html[at:])
    page.finish_block()

    kept = page.regions and region_with_article(page)
    return [block for block in page.blocks if block.region in (0, kept)]


def region_with_article(page: PageReader) -> int:
    """The doubtful region that holds the article of a page without long blocks elsewhere, or 0."""
    long_in = {block.region for block in page.blocks if first_label(block)}
    if 0 in long_in or not long_in & page.doubtful:
        return 0
    sizes = Counter()
    for block in page.blocks:
        sizes[block.region] += len(block.text)
    largest, size = sizes.most_common(1)[0]
    return largest if largest in page.doubtful & long_in and 2 * size > sizes.total() else 0


def is_short(text: str) -> bool:
    """Whether a text has fewer than SHORT_WORDS words, in any script."""
    spaced, letters = UNSPACED.subn(" ", text)
    words = sum(1 for _ in islice(WORD_PART.finditer(spaced), SHORT_WORDS))
    return words + letters // UNSPACED_LETTERS < SHORT_WORDS


def first_label(block: Block) -> bool | None:
    """Article text (True), boilerplate (False), or left open (None).

    A paragraph of an article may be one link, so there only linked items of lists are boilerplate.
    """
    if block.linked > MAX_LINK_DENSITY * len(block.text):
        return None if block.article and not block.listed else False
    return None if is_short(block.text) else True


def nearest_labels(labels: list[bool | None], default: bool) -> list[bool]:
    """Open labels replaced by the nearest decided one; text wins ties, ``default`` holds where none is decided."""
    known = [i for i, label in enumerate(labels) if label is not None]
    if not known:
        return [default] * len(labels)
    out, k = [], 0
    for i, label in enumerate(labels):
        while k + 1 < len(known) and known[k + 1] <= i:
            k += 1
        around = [j for j in (known[k], known[min(k + 1, len(known) - 1)])]
        near = min(abs(j - i) for j in around)
        out.append(label if label is not None else any(labels[j] for j in around if abs(j - i) == near))
    return out


def main_text(html: str | None) -> str:
    """The article of one page: its text blocks joined by an empty line; '' for null or a page without text.

    Where the page has article or main elements with text, only their blocks
    count; the rules then drop link lists inside them.
    """
    blocks = blocks_of(html or "")
    inside = [b for b in blocks if b.article]
    if inside:
        blocks = inside
    kept = nearest_labels([first_label(b) for b in blocks], default=True)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Only page_id, url and html are read, so other columns may have any name.
    Null html gives an empty text; repeated rows give repeated results.
    """

    def compute(ids, urls, html):
        texts = [main_text(h) for h in html]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

    return map_slices(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", compute)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(scan_table(spark, folder, "pages"))
