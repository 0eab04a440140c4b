"""Extract the main text of web pages by tag-path ratios.

Text is attributed to the path of block elements from the root down to it.  Paths that carry an article
have much text and punctuation for the number of blocks on them; menus and notices have little.  Both
ratios are taken per path, smoothed over neighbouring blocks, multiplied, and compared with a share of the
page's mean.  Where most text of an article passes, its short blocks, such as list items and table cells, belong to
it too.  Elements that never hold article text are left out before; so are those whose name says that
they lie beside the article, unless they turn out to be wrapped around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others start a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# Elements whose content is no article text.
APART = frozenset(
    "aside button canvas datalist dialog footer head iframe math menu nav noscript object script select style svg template textarea title".split()
)
# Words in the class, id or role of elements beside the article.
BESIDE = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widget)(?:$|[\s_-])"
)
# Elements that structure the text of the element around them.
PARTS = frozenset("blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table tbody td tfoot th thead tr ul".split())
ARTICLES = ("article", "main")
# Elements that a following element of the second set ends, as HTML lets authors omit their end tags.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
PUNCTUATION = re.compile(r"[^\w\s]")


class Blocks(HTMLParser):
    """Collects the blocks of text of a page, in page order.

    Elements named as lying beside the article are numbered as they start.  Whether they are left out is
    known at the end of the page only: names such as ``content-sidebar-wrap`` are given to the whole page too.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it or an element around it is no article text, innermost numbered element
        self.holders: list[int] = []  # of each open element: the one whose text it is part of
        self.found: list[tuple[tuple[str, ...], int, list[tuple[str, bool, int]]]] = []
        self.held_by_article: set[int] = set()
        self.started = 0
        self.parts: list[tuple[str, bool, int]] = []  # text, whether it is in a link, innermost numbered element
        # Of each numbered element: the one around it, the characters in it, and whether an article starts in it.  0 is the page.
        self.around, self.chars, self.wraps = [0], [0], [True]
        self.articles, self.within = 0, [0]  # article and main elements so far, and how many are around each numbered element

    def end_block(self) -> None:
        if self.parts:
            self.found.append((tuple(tag for tag, _, _ in self.open if tag not in INLINE), self.holders[-1] if self.holders else 0, self.parts))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((" ", False, self.open[-1][2] if self.open else 0))
            return
        if tag not in INLINE:
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if tag in ENDED_BY.get(name, ()):
                    del self.open[at:], self.holders[at:]
                    break
                if name not in INLINE and name not in ENDED_BY:
                    break
        if tag in VOID:
            return
        _, apart, inside = self.open[-1] if self.open else ("", False, 0)
        holder, self.started = self.holders[-1] if self.holders else 0, self.started + 1
        in_article = holder in self.held_by_article
        apart = apart or tag in APART or tag == "header" and not in_article
        beside = not apart and (tag == "form" or any(BESIDE.search(v) for k, v in attrs if v and k in ("class", "id", "role")))
        if not apart and (tag in ("main", "h1") or tag == "article" and not beside):
            self.articles += tag != "h1"
            at = inside
            while not self.wraps[at]:
                self.wraps[at] = True
                at = self.around[at]
        if beside and tag not in ("html", "body", *ARTICLES):
            self.around.append(inside)
            self.chars.append(0)
            self.wraps.append(tag == "h1")
            self.within.append(sum(name in ARTICLES for name, _, _ in self.open))
            inside = len(self.around) - 1
        self.open.append((tag, apart, inside))
        if tag in ARTICLES:
            self.held_by_article.add(self.started)
        self.holders.append(self.started if tag in ARTICLES or not (in_article or tag in PARTS or tag in INLINE) else holder)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if any(name not in INLINE for name, _, _ in self.open[at:]):
                    self.end_block()
                del self.open[at:], self.holders[at:]
                return

    def handle_data(self, data: str) -> None:
        _, apart, inside = self.open[-1] if self.open else ("", False, 0)
        if not apart:
            self.parts.append((data, any(tag == "a" for tag, _, _ in self.open), inside))
            self.chars[inside] += len(data.strip())

    def blocks(self) -> list[tuple[tuple[str, ...], int, str, int]]:
        """``(path, holder, text, characters in links)`` of each block, without what lies beside the article.

        ``holder`` is the number of the article that the block is in or, outside of any, of the innermost element
        that is no mere part of a text.

        An element named so is kept if an article, the main part or the main heading starts in it.  It is also
        kept if it has most of the page's text, unless the page has an article or main part elsewhere.
        """
        self.end_block()
        chars = list(self.chars)
        for number in range(len(chars) - 1, 0, -1):
            chars[self.around[number]] += chars[number]
        kept = [True]
        for number in range(1, len(chars)):
            most = 2 * chars[number] > chars[0] and self.articles <= self.within[number]
            kept.append(kept[self.around[number]] and (self.wraps[number] or most))
        out = []
        for path, holder, parts in self.found:
            text = " ".join("".join(data for data, _, inside in parts if kept[inside]).split())
            if text:
                out.append((path, holder, text, sum(len(data) for data, linked, inside in parts if linked and kept[inside])))
        return out


def content_blocks(blocks: list[tuple[tuple[str, ...], int, str, int]], articles: set[int], share: float = 0.1) -> list[str]:
    """Texts of the blocks whose smoothed path ratios reach ``share`` of the page's mean, and of those that belong to them.

    If most text of a holder reaches it, its other blocks belong to them.  Outside ``articles``, a block of mostly links
    must reach it itself, and among such text.
    """
    if not blocks:
        return []
    chars, signs, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text, linked in blocks:
        chars[path] += max(0, len(text) - linked)
        signs[path] += len(PUNCTUATION.findall(text)) if linked < len(text) else 0
        count[path] += 1
    ratios = np.array([(chars[path] / count[path], 1 + signs[path] / count[path]) for path, *_ in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * ratios + 0.25 * padded[2:]
    fused = np.sqrt(smooth[:, 0] * smooth[:, 1])
    passes = fused >= share * fused.mean()
    balance = defaultdict(int)
    for (_, holder, text, linked), passed in zip(blocks, passes):
        balance[holder] += (1 if passed else -1) * max(0, len(text) - linked)

    def belongs(holder: int, text: str, linked: int, passed: bool) -> bool:
        if holder not in articles and 2 * linked > len(text):
            return passed and balance[holder] > 0
        return passed or balance[holder] > 0

    return [text for (_, holder, text, linked), passed in zip(blocks, passes) if belongs(holder, text, linked, passed)]


def main_text(html: str | None) -> str:
    """The article text of a page: its blocks in page order, joined by blanks."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    return " ".join(content_blocks(page.blocks(), page.held_by_article))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row of ``pages``.

    The whole page is read, also if it is cut off or its tags do not match.  A null or empty page, or one
    without article text, gives an empty text.  All other columns are kept; a column named ``text`` is
    replaced.
    """

    @F.arrow_udf("string")
    def texts(pages_html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages_html], pa.string())

    return pages.withColumn("text", texts("html"))
