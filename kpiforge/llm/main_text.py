"""Main text of web pages: parser events, text-to-tag ratios and their smoothed clusters.

The standard library's parser streams a page into blocks of text.  A block's ratio
of characters to tags is high in running text and low in menus and link lists.
Smoothed over neighbouring blocks and cut at a threshold, the ratios show which part
of the page is content; the article is the element around that part.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that never hold article text.
SKIPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Elements whose text belongs to the line around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when the next one of their kind begins, unless a new list or table lies between.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that running text and its headings consist of.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
#: Words in class, id or role that mark parts beside the article.
ASIDE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related search share sidebar signup social sponsor sponsored subscribe widget".split()
)
COMMENTS = frozenset("comment comments disqus".split())
#: Beside these words a name only says that something has comments, not that it is them.
ABOUT_COMMENTS = frozenset("has with no without show hide enabled disabled open closed status".split())


@dataclass
class Block:
    """A line of text with the tags before it and the number of the element it is in."""

    text: str
    tags: int
    element: int


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page outside skipped parts.

    Elements are numbered as they open: ``names`` has their tags, ``parents`` the
    numbers of the elements around them (always smaller), ``marked`` those whose class,
    id or role names a part beside the article, and ``linked`` those with a block that
    is mostly links.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, skipped
        self.n_open: Counter = Counter()
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.names, self.parents, self.marked, self.linked = [""], [0], set(), set()
        self.tags = self.link_chars = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.tags, self.open[-1][1]))
            self.tags = 0
            if 2 * self.link_chars > len(text):
                self.linked.add(self.open[-1][1])
        self.text, self.link_chars = [], 0

    def skips(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """True for parts that are never article text: menus, forms, page headers, hidden parts and reader comments."""
        if tag in SKIPPED or (tag == "header" and not self.n_open["article"] and not self.n_open["main"]):
            return True
        if tag in ("html", "body", "main"):
            return False
        names = " ".join(str(attrs.get(a) or "") for a in ("class", "id")).lower().split()
        words = [set(re.split(r"[^a-z]+", n)) for n in names] if tag not in INLINE and tag not in HEADINGS else []
        return "hidden" in attrs or any(w & COMMENTS and not w & ABOUT_COMMENTS for w in words)

    def marks(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """True for blocks named after parts beside the article; the id of a section is only its topic."""
        if tag in ("html", "body", "main") or tag in HEADINGS or tag in INLINE:
            return False
        named = ("class", "role") if tag == "section" else ("class", "id", "role")
        words = " ".join(str(attrs.get(a) or "") for a in named).lower()
        return not ASIDE.isdisjoint(re.split(r"[^a-z]+", words))

    def leave(self, depth: int) -> None:
        self.n_open.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        self.in_link |= tag == "a"
        skipped = tag not in VOID and self.skips(tag, dict(attrs))
        if tag in INLINE and not skipped:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag not in VOID:
            while self.open[-1][0] in CLOSES.get(tag, "").split():
                self.leave(len(self.open) - 1)
            if self.marks(tag, dict(attrs)):
                self.marked.add(len(self.names))
            _, parent, inside_skipped = self.open[-1]
            self.open.append((tag, len(self.names), inside_skipped or skipped))
            self.n_open[tag] += 1
            self.names.append(tag)
            self.parents.append(parent)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.in_link &= tag != "a"
        if self.n_open[tag]:
            self.end_block()
            self.leave(next(d for d in range(len(self.open) - 1, 0, -1) if self.open[d][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.in_link:
                self.link_chars += len(data.strip())

    def finish(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks

    def totals(self, own: dict[int, int]) -> list[int]:
        """For every element, the sum of ``own`` over it and all inside."""
        sums = [own.get(e, 0) for e in range(len(self.names))]
        for e in range(len(sums) - 1, 0, -1):
            sums[self.parents[e]] += sums[e]
        return sums

    def inside(self, roots: set[int]) -> list[bool]:
        """For every element, whether it is one of ``roots`` or in one."""
        found = [0 in roots]
        for e in range(1, len(self.names)):
            found.append(e in roots or found[self.parents[e]])
        return found

    def path(self, element: int) -> list[int]:
        """The elements around ``element``, outermost first, and itself."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path[::-1]


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian average over neighbours; at the ends over those that exist."""
    reach = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total, weight = (np.convolve(x, kernel)[reach : reach + len(ratios)] for x in (ratios, np.ones(len(ratios))))
    return total / weight


def content_threshold(values: np.ndarray) -> float:
    """The middle between the means of the low and the high cluster (two-means in one dimension).

    Means less than a factor of two apart are no clusters: everything is content then.
    """
    cut = float(values.mean())
    for _ in range(50):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or not len(high):
            return cut
        moved = (low.mean() + high.mean()) / 2
        if high.mean() < 2 * low.mean():
            return float(values.min())
        if abs(moved - cut) < 1e-9:
            break
        cut = float(moved)
    return cut


def characters(blocks: Iterable[Block]) -> dict[int, int]:
    """Characters of the blocks directly in each element."""
    held: dict[int, int] = {}
    for block in blocks:
        held[block.element] = held.get(block.element, 0) + len(block.text)
    return held


def running_text(page: PageBlocks, blocks: list[Block], sigma: float) -> list[int]:
    """Characters in content blocks within every element."""
    ratios = smoothed(np.array([len(b.text) / (b.tags + 1) for b in blocks]), sigma)
    least = content_threshold(ratios)
    return page.totals(characters(b for b, ratio in zip(blocks, ratios) if ratio >= least))


def without_marked(page: PageBlocks, sigma: float) -> list[Block]:
    """The blocks of a page outside the marked elements that stand beside the article.

    A marked element stays if it is an article of its own or holds the article with
    the most running text, or more than half of the running text of the article
    around it; on a page without articles, of the page.
    """
    if not page.marked or not page.blocks:
        return page.blocks
    held = running_text(page, page.blocks, sigma)
    articles = [e for e, name in enumerate(page.names) if name == "article" and held[e]]
    longest = max(articles, key=lambda e: (held[e], -e), default=0)
    around_longest = set(page.path(longest)) if longest else set()
    home, beside = [0] * len(page.names), set()  # the closest article at or around each element
    for e in range(1, len(page.names)):
        around = home[page.parents[e]]
        home[e] = e if page.names[e] == "article" else around
        if e in page.marked and e not in around_longest and not (page.names[e] == "article" and not around):
            if not ((around or not longest) and 2 * held[e] > held[around]):
                beside.add(e)
    dropped, blocks, passed = page.inside(beside), [], 0
    for b in page.blocks:
        if dropped[b.element]:
            passed += b.tags
        else:
            blocks.append(Block(b.text, b.tags + passed, b.element))
            passed = 0
    return blocks


def whole_article(region: int, blocks: list[Block], page: PageBlocks) -> set[int]:
    """The outermost article around ``region`` with the long articles next to it, else its main element.

    Articles next to it count from half of its length.  Without either element, the
    region grows as long as that adds only paragraphs, headings, lists and quotations
    that are not mostly links.
    """
    around = page.path(region)
    if found := [e for e in around if page.names[e] == "article"]:
        size = page.totals(characters(blocks))
        siblings = (e for e, parent in enumerate(page.parents) if e and parent == page.parents[found[0]])
        return {found[0]} | {e for e in siblings if page.names[e] == "article" and 2 * size[e] >= size[found[0]]}
    if found := [e for e in around if page.names[e] == "main"]:
        return {found[0]}
    depth = {e: d for d, e in enumerate(around)}
    shared, prose = [0] * len(page.names), [False] * len(page.names)  # depth of the last common element, text below it
    for e in range(1, len(page.names)):
        parent = page.parents[e]
        shared[e] = depth.get(e, shared[parent])
        prose[e] = e not in depth and (prose[parent] or page.names[e] in PROSE)
    others = [b.element for b in blocks if shared[b.element] < len(around) - 1]
    widest = max((shared[e] + 1 for e in others if e in page.linked or not prose[e]), default=0)
    return {around[widest]}


def main_text(html: str | None, *, sigma: float = 1.0, most: float = 0.75) -> str:
    """The article of a page, one line per block; empty if the page has none.

    The smallest element that holds at least the share ``most`` of the characters in
    content blocks shows where the article is.  All blocks of the article or main
    element around it count, also short ones.  Reader comments never do, however long.
    """
    page = PageBlocks()
    page.finish(html or "")
    blocks = without_marked(page, sigma)
    if not blocks:
        return ""
    held = running_text(page, blocks, sigma)
    region = max(e for e, n in enumerate(held) if n and n >= most * held[0])
    inside = page.inside({region})
    inside = [b for b in blocks if inside[b.element]]
    if len(inside) == 1 and len(blocks) > 1:  # one long paragraph: its parent is the article
        region = page.parents[region]
    article = page.inside(whole_article(region, blocks, page))
    return "\n".join(b.text for b in blocks if article[b.element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html, ...)``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).  Pages
    with NULL, empty or text-free html have an empty text; broken markup is read as
    far as the parser gets, which is to the end.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(_extract, schema)
