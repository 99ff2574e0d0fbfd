"""Extract the main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of tags above it, their classes
and ids included. Blocks of one path look alike, so their text length and punctuation
are taken together, as means per block. Each path is smoothed with the paths beside it
under the same parent, length and punctuation are fused into one figure, and paths
far below the best one are dropped. Elements that say they are no article (menus, adverts,
comments), and all outside an article that is marked, count for a small part of their figure.

Lists, tables and captions are short, so they go with the paragraphs beside them: what lies
in the same element as a kept paragraph is kept, unless it is nothing but links or
says it is no article. Only elements that are never text, such as scripts and forms, take no part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .arrow_text import add_columns, text_slices

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("applet audio button canvas dialog embed form frame frameset head iframe map math noscript object script select style svg template textarea title video".split())
NO_ARTICLE = frozenset("aside footer menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that share another one with the rest of their text.
PARTS = HEADINGS | {"p"}
#: An open element of the first kind ends when one of the second begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Names, as a class, id or role, of what is not the article.
ASIDE = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|user|reader|primary|secondary|global|post|article|blog)[-_]?)?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu\w*|nav\w*|sidebar|sidenav|footer|masthead|comments?|commentlist|replies|disqus\w*|respond"
    r"|cookies?|consent|gdpr|notice|newsletter|subscribe|subscription|popup|modal|overlay|share|sharing|social|related|recommended|breadcrumbs?"
    r"|login|signup|widget|toolbar|pagination|pager|search|contentinfo|complementary|navigation|alert|alertdialog)(?:[-_].*|\d*)",
    re.IGNORECASE,
)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
#: Share of the best path's figure that a path needs.
THRESHOLD = 0.7
#: What the figure of a path counts for that says it is no article.
FAINT = 0.01


class _Element(NamedTuple):
    """An open element, with what it takes over from those above it."""

    tag: str
    number: int
    path: int
    dropped: bool = False
    faint: bool = False
    heading: bool = False
    header: bool = False
    article: bool = False


class _Block(NamedTuple):
    within: _Element
    only_links: bool
    text: str


class _Page(HTMLParser):
    """Reads a page as `blocks`. Time and memory grow with its length, however deep its elements are nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.open = [_Element("", 0, 0)]
        self.count: Counter[str] = Counter()
        self.above = [0]  # the element above each element
        self.paths: dict[tuple[int, str], int] = {}
        self.path_above = [0]
        self.text: list[str] = []
        self.in_link, self.only_links = False, True

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.in_link |= tag == "a"
            return
        if tag in EMPTY:
            self.text.append(" ")
            return
        self._end_block()
        if self.open[-1].tag == "p" or tag in ENDS.get(self.open[-1].tag, ()):
            self.count[self.open.pop().tag] -= 1
        above, attrs = self.open[-1], dict(attrs)
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        path = self.paths.setdefault((above.path, f"{tag} {names}"), len(self.path_above))
        if path == len(self.path_above):
            self.path_above.append(above.path)
        never = tag in NEVER_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attrs.get("style") or "")
        self.open.append(_Element(
            tag, len(self.above), path, above.dropped or bool(never), above.faint or self._is_faint(tag, names, above.article),
            above.heading or tag in HEADINGS, above.header or tag == "header", above.article or tag == "article",
        ))
        self.above.append(above.number)
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.text.append("" if tag in INLINE else " ")

    def handle_endtag(self, tag):
        if tag in INLINE or tag in EMPTY:
            self.in_link &= tag != "a"
            return
        self._end_block()
        while self.count[tag]:
            closed = self.open.pop().tag
            self.count[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data):
        if not self.open[-1].dropped:
            self.text.append(data)
            self.only_links &= self.in_link or data.isspace()

    def close(self):
        super().close()
        self._end_block()

    def _is_faint(self, tag: str, names: str, in_article: bool) -> bool:
        if tag in ("html", "body", "main") or tag == "article" and not in_article:
            return False
        if tag == "header":
            return not in_article
        return tag in NO_ARTICLE or any(ASIDE.fullmatch(name) for name in names.split())

    def _end_block(self):
        text = " ".join("".join(self.text).split())
        within, only_links, self.only_links = self.open[-1], self.only_links, True
        self.text.clear()
        if text and (within.heading or within.faint or not within.header):
            self.blocks.append(_Block(within, only_links, text))


def main_text(html: str | None, threshold: float = THRESHOLD) -> str:
    """The main text of a page; blocks are joined by one space."""
    if not html:
        return ""
    if html.count("<") > 2 * html.count(">") + 100:
        # Mostly tags that never end; each would be searched up to the end of the page.
        html = re.sub(r"<(?=[^<>]*(?:<|$))", "&lt;", html)
    page = _Page()
    page.feed(html)
    page.close()
    blocks = page.blocks
    marked = any(b.within.article and not b.within.faint for b in blocks)
    by_path, by_parent = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        for sums in (by_path[block.within.path], by_parent[page.path_above[block.within.path]]):
            sums[0] += 1
            sums[1] += len(block.text)
            sums[2] += len(PUNCTUATION.findall(block.text))

    def figure(element: _Element) -> float:
        own, beside = by_path[element.path], by_parent[page.path_above[element.path]]
        length, marks = ((own[k] / own[0] + beside[k] / beside[0]) / 2 for k in (1, 2))
        return (length * (1 + marks)) ** 0.5 * (FAINT if faint(element) else 1)

    def faint(element: _Element) -> bool:
        return element.faint or marked and not element.article

    figures = {path: figure(element) for path, element in {b.within.path: b.within for b in blocks}.items()}
    least = threshold * max(figures.values(), default=0)
    # Elements that hold a kept paragraph or heading, and all within them; those above have smaller numbers.
    around = {page.above[b.within.number] if b.within.tag in PARTS else b.within.number for b in blocks if figures[b.within.path] >= least} - {0}
    beside = [False] * len(page.above)
    for number in range(1, len(beside)):
        beside[number] = number in around or beside[page.above[number]]

    def belongs(block: _Block) -> bool:
        return not faint(block.within) and beside[block.within.number] and (block.within.article or not block.only_links)

    kept, next_kept = [], False
    for block in reversed(blocks):
        # A heading goes with what it heads.
        next_kept = figures[block.within.path] >= least or (next_kept and not faint(block.within) if block.within.heading else belongs(block))
        if next_kept:
            kept.append(block.text)
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", without: tuple[str, ...] = ()) -> DataFrame:
    """`pages` with the main text of each page.

    Null and empty pages, and pages without text, give the empty text. Broken
    markup is read as far as it goes. An input column named like the new one is
    replaced; columns in `without` are read but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for rows, _, _ in text_slices(batches, html_column):
            yield rows, {text_column: pa.array(map(main_text, rows.column(html_column).to_pylist()), pa.string())}

    return add_columns(pages, f"`{text_column}` string", run, without)
