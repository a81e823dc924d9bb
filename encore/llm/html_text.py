"""The main text of web pages, by how much text their lines hold for each tag.

A page is read once, as a stream of parser events.  Elements that never belong
to an article (menus, scripts, adverts, comments and so on) are passed over, by
their tag or by what their class, id or role calls them.  One that holds most
of the text of a page without an article is read all the same.  The rest falls
into lines, one for each block, with the ratio of its characters to its tags.
The ratios are smoothed with a Gaussian, on a logarithmic scale, and split into
two clusters; lines in the upper one mark the regions that hold the page's
content.  Blocks that are nothing but links are menus, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSED_OVER = {
    "aside", "button", "dialog", "footer", "head", "header", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title",
}
NOT_CONTENT = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
REGION = {"body", "div", "section"}
WITHIN = {"blockquote", "dl", "ol", "table", "ul"}  # parts of the region around them
MENU_LINKS = 3
FULL_LINE = 100  # characters for each tag from which a line counts as text, whatever the others hold
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")
NEGATED = {"has", "no", "with", "without"}
NAME_PART = re.compile(r"[a-z]+")


def names_no_content(value: str) -> bool:
    """Whether a name in a class, id or role begins or ends with a listed word, as comment-list does and no-sidebar doesn't."""
    for name in value.lower().split():
        parts = NAME_PART.findall(name)
        if parts and (parts[0] in NOT_CONTENT or parts[-1] in NOT_CONTENT and not NEGATED.intersection(parts[:-1])):
            return True
    return False


class Line(NamedTuple):
    """A block's text, how many tags it has, and where it lies."""

    text: str
    tags: int
    region: int
    named: int  # the innermost element around it that is named as no content, or 0
    box: int  # the innermost element around it that holds blocks
    links: int
    linked: int  # characters within links


class Open(NamedTuple):
    tag: str
    region: int
    named: int
    box: int


class PageLines(HTMLParser):
    """Gathers the lines of a page in one pass."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = self.links = self.linked = self.in_link = 0
        self.passing: str | None = None
        self.depth = 0
        self.stack = [Open("", 0, 0, 0)]
        self.open: Counter[str] = Counter()
        self.n_regions = self.n_boxes = 0
        self.in_article = 0
        self.articles: set[int] = set()
        self.around: dict[int, int] = {}
        self.named_in = [0]  # for each named element, the one around it

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            here = self.stack[-1]
            self.lines.append(Line(text, self.tags, here.region, here.named, here.box, self.links, self.linked))
            if self.in_article and not here.named:
                self.articles.add(here.region)
        self.text, self.tags, self.links, self.linked = [], 0, 0, 0

    def enter(self, tag: str, named: bool) -> None:
        outer, region, around, _ = self.stack[-1]
        if tag in ARTICLE:
            around = 0
        if named:
            self.named_in.append(around)
            around = len(self.named_in) - 1
        if not self.in_article and (tag in ARTICLE or tag in REGION):
            self.n_regions += 1
            self.around[self.n_regions] = 0 if outer in ("", "body") else region
            region = self.n_regions
        self.n_boxes += 1
        self.stack.append(Open(tag, region, around, self.n_boxes))
        self.open[tag] += 1
        self.in_article += tag in ARTICLE

    def leave(self, tag: str) -> None:
        while self.open[tag]:
            closed = self.stack.pop().tag
            self.open[closed] -= 1
            self.in_article -= closed in ARTICLE
            if closed == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.passing:
            if tag == self.passing:
                self.depth += 1
            if not (tag in ARTICLE or tag == "body"):
                return
            self.passing = None  # an element left open ends where the page's body or article begins
        if tag not in INLINE:
            self.end_line()
            if self.stack[-1].tag == "p":
                self.leave("p")
        if tag in PASSED_OVER:
            self.passing, self.depth = tag, 1
            return
        self.tags += 1
        if tag == "a":
            self.links += 1
            self.in_link = 1
        named = tag not in VOID and tag not in ARTICLE and tag not in ("html", "body") and (
            tag == "form" or any(k in ("class", "id", "role") and v and names_no_content(v) for k, v in attrs))
        if named and tag in INLINE:
            self.end_line()
        if named or tag in ARTICLE or tag in REGION or tag in WITHIN or self.open[tag]:
            self.enter(tag, named)

    def handle_endtag(self, tag: str) -> None:
        if self.passing:
            if tag == self.passing:
                self.depth -= 1
                if not self.depth:
                    self.passing = None
            return
        if tag == "a":
            self.in_link = 0
        if tag not in INLINE or self.open[tag]:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.passing:
            self.text.append(data)
            self.linked += self.in_link * len("".join(data.split()))


def page_lines(html: str) -> tuple[list[Line], PageLines]:
    """The page's lines outside menus and elements named as no content.

    Such an element counts nonetheless if it holds most of the text of a page
    without an article.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    held = [0] * len(page.named_in)
    for line in page.lines:
        held[line.named] += len(line.text) - line.text.count(" ")
    total = sum(held)
    for k in range(len(held) - 1, 0, -1):  # inner elements have higher numbers than those around them
        if page.named_in[k]:
            held[page.named_in[k]] += held[k]
    lines = [x for x in page.lines if not x.named or (not page.articles and 2 * held[x.named] > total)]
    boxes = defaultdict(list)
    for line in lines:
        boxes[line.box].append(line)
    menus = {box for box, own in boxes.items() if sum(x.links for x in own) >= MENU_LINKS and only_links(own)}
    return [x for x in lines if x.box not in menus], page


def only_links(lines: list[Line]) -> bool:
    """Whether at least nine tenths of the text is links."""
    return 10 * sum(x.linked for x in lines) >= 9 * sum(len(x.text) - x.text.count(" ") for x in lines)


def smoothed(ratios: np.ndarray, region: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """The ratios, each averaged with its neighbours in the same region by a Gaussian weight."""
    total, weights = ratios.copy(), np.ones(len(ratios))
    for apart in range(1, min(4, len(ratios))):
        weight = np.exp(-(apart ** 2) / (2 * sigma ** 2)) * (region[apart:] == region[:-apart])
        total[apart:] += weight * ratios[:-apart]
        total[:-apart] += weight * ratios[apart:]
        weights[apart:] += weight
        weights[:-apart] += weight
    return total / weights


def threshold(values: np.ndarray) -> float:
    """The midpoint between two clusters of values, by two-means."""
    low, high = values.min(), values.max()
    for _ in range(20):
        cut = (low + high) / 2
        upper = values > cut
        if not upper.any():
            break
        low, high = values[~upper].mean(), values[upper].mean()
    return (low + high) / 2


def beside_content(regions: list[int], content: set[int], links: set[int]) -> set[int]:
    """The content with all regions that follow or precede it on the page, up to the next one that is only links."""
    found = set(content)
    for order in (regions, regions[::-1]):
        near = False
        for region in order:
            near = region in found or (near and region not in links)
            if near:
                found.add(region)
    return found


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by a space.

    Regions count as a whole: a short line or list between long lines is part
    of the article, and so are short blocks beside a region with content and
    regions inside one.  An article or main element is a single region and
    always content.
    """
    html = html or ""
    last = max(html.rfind("<"), 0)
    lines, page = page_lines(html[:last] if UNFINISHED_TAG.match(html, last) else html)
    if not lines:
        return ""
    region = [x.region for x in lines]
    if len({*region}) > 1:
        ratio = np.log([min(len(x.text) / max(x.tags, 1), FULL_LINE) for x in lines])
        ratio = smoothed(ratio, np.array(region))
        content = page.articles | {r for r, high in zip(region, ratio >= threshold(ratio)) if high}
        for inner, outer in page.around.items():
            if outer in content:
                content.add(inner)
        if not page.articles:
            by_region = defaultdict(list)
            for line in lines:
                by_region[line.region].append(line)
            content = beside_content(region, content, {r for r, own in by_region.items() if only_links(own)})
        lines = [x for x in lines if x.region in content]
    return " ".join(x.text for x in lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.record_batch({
            "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        })


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page, one row for each row given.

    A null or empty page, or one without content, has an empty text.  Markup
    that is broken or cut off is read as far as it goes.  Other columns are
    ignored.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
