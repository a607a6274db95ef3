"""Main text of web pages by composite text density.

Every block of a page gets a density: characters outside links per tag.  The
block whose children have the largest sum of densities is the heart of the
article.  On the way from it to the body, each level adds the neighbours that
belong to the article: those as dense as the body and of comparable size, those
of the heart's own kind, and the title.  Elements that never hold article text
(navigation, scripts) are left out beforehand.  A form, or a block whose class,
id or role names another part of the page, counts as less dense, so it is left
out unless the article itself stands in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
NOT_TEXT = frozenset("""aside button canvas footer head iframe menu nav noscript object script select style svg
    template textarea title""".split())
# Words in a class, id or role that mark a part of the page as no part of the article.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies share sharing
    sidebar social sponsor sponsored subscribe""".split())
CLOSES_PARAGRAPH = BLOCKS - {"body", "html", "li", "td", "th", "tr", "dd", "dt", "tbody", "thead", "tfoot"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
MENU_TAGS = 5  # a block with as many tags and no text outside links is a menu, wherever it stands
COMPARABLE = 0.25  # part of the heart's characters that a neighbour needs
# What the density of a marked block, and of all in it, is multiplied by: less if its whole name is such a word.
MARKED, NAMED = 0.25, 0.02
HEAD_PARTS = frozenset("base head html link meta noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote"}
# Blocks that say nothing about what they hold.
CONTAINERS = frozenset("body center details dialog div fieldset form header html main table td th".split())

_WORDS = re.compile(r"[a-z]+")


class PageBlocks(HTMLParser):
    """Blocks of a page in page order, each with its parent, and the text pieces between their edges."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.chars, self.linked, self.tags = [-1], [0], [0], [1]
        self.kind, self.mark, self.weight = [("", "")], [1.0], [1.0]  # kind: element and class
        self.pieces: list[tuple[int, str]] = []  # block, text; an edge has the text ""
        self.open: list[tuple[str, int]] = []  # element, its block; -1 for what is left out
        self.links = 0

    def _block(self) -> int:
        return self.open[-1][1] if self.open else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._leave_head()
        if tag in CLOSES_PARAGRAPH:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        block = self._block()
        if block >= 0:
            self.tags[block] += 1
        if tag in VOID:
            if tag in ("br", "hr") and block >= 0:
                self.pieces.append((block, " "))
            return
        shown = tag in ("html", "body", "main", "article") or all(name != "hidden" for name, _ in attrs)
        if block < 0 or tag in NOT_TEXT or not shown:
            self.open.append((tag, -1))
        elif (mark := self._mark(tag, attrs)) < 1 or tag in BLOCKS:
            self.parent.append(block)
            self.kind.append((tag, dict(attrs).get("class") or ""))
            self.mark.append(mark)
            self.weight.append(self.weight[block] * mark)
            for sums, first in ((self.chars, 0), (self.linked, 0), (self.tags, 1)):
                sums.append(first)
            self.open.append((tag, len(self.parent) - 1))
        else:
            self.open.append((tag, block))
        self.links += tag == "a"
        if tag in BLOCKS:
            self.pieces.append((max(0, self._block()), ""))

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> float:
        """What the density of an element counts for by its names; 1 if they say nothing against it."""
        if tag in ("html", "body", "main", "article"):
            return 1
        if tag == "header":  # of the page; an article's own header is part of it
            return 1 if any(name in ("article", "main") for name, _ in self.open) else MARKED
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        if not MARKS.isdisjoint(names.split()):
            return NAMED
        # A longer name that holds such a word may say what a wrapper has beside the article, and means little on a paragraph.
        return MARKED if tag == "form" or tag not in PARAGRAPHS and not MARKS.isdisjoint(_WORDS.findall(names)) else 1

    def _leave_head(self) -> None:
        """The head's end tag may be missing: it ends before the first thing that it cannot hold."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _close(self, tags: set[str], limits: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` stands before it."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in tags:
                self.links -= sum(n == "a" for n, _ in self.open[i:])
                if any(n in BLOCKS for n, _ in self.open[i:]):
                    self.pieces.append((0, ""))
                del self.open[i:]
                return
            if name in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag never closes a block around it.
        self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._leave_head()
        block = self._block()
        if block >= 0 and data:
            self.pieces.append((block, data))
            length = len("".join(data.split()))
            self.chars[block] += length
            self.linked[block] += length if self.links else 0

    def chosen(self) -> set[int]:
        """The blocks that make up the article."""
        n, parent, kind, own = len(self.parent), self.parent, self.kind, list(self.chars)
        titles = [c if k[0] in HEADINGS else 0 for c, k in zip(own, kind, strict=True)]
        level = [k[0] if k[0] in HEADINGS else "none" for k in kind]  # highest heading in a block
        for i in range(n - 1, 0, -1):  # children come after their parents
            for sums in (self.chars, self.linked, self.tags, titles):
                sums[parent[i]] += sums[i]
            level[parent[i]] = min(level[parent[i]], level[i])
        density = [(c - a) / t for c, a, t in zip(self.chars, self.linked, self.tags, strict=True)]
        total, children = [0.0] * n, [[] for _ in range(n)]
        for i in range(1, n):
            total[parent[i]] += density[i] * self.weight[i]
            children[parent[i]].append(i)
        heart = max(range(n), key=lambda i: (max(total[i], density[i] * self.weight[i]), -i))
        frame = {i for i in range(n) if kind[i][0] in ("", "html", "body")}
        body = max(frame)
        # An article without a block of its own is spread over the body; its largest part then stands for it.
        spread = heart in frame
        heart = body if spread else heart
        largest = max(children[heart], key=lambda i: self.chars[i] - self.linked[i], default=heart) if spread else heart
        paragraphs = sum(self.chars[i] for i in children[heart] if spread and kind[i][0] not in CONTAINERS)
        size = COMPARABLE * max(self.chars[largest], paragraphs)

        def stands_out(i: int) -> bool:
            return density[i] * self.mark[i] >= density[body] and self.chars[i] >= size

        def belongs(i: int, beside: int) -> bool:
            """Whether a block is part of the article, as is the block ``beside`` it."""
            if i == beside:
                return True
            if self.tags[i] >= MENU_TAGS and self.chars[i] == self.linked[i] > 0:
                return False
            if stands_out(i) and (children[i] or not children[beside]):
                return True
            if self.mark[i] < 1:
                return False
            if i < beside and level[i] < level[beside] and 2 * titles[i] >= self.chars[i] > self.linked[i]:
                return True
            if kind[i][0] in CONTAINERS:
                return kind[i] == kind[beside] and kind[i][1] != ""
            return spread or parent[i] not in frame or kind[i][0] == kind[beside][0]

        path = [heart]
        while parent[path[-1]] >= 0:
            path.append(parent[path[-1]])
        article = max((k for k, i in enumerate(path) if kind[i][0] == "article"), default=0)
        # Blocks taken whole, and blocks of which only the text outside other blocks is taken.
        whole = {i for i in children[heart] if belongs(i, largest)} if spread else {path[article]}
        if spread and whole:  # short plain blocks between its parts
            first, last = min(whole), max(whole)
            whole |= {i for i in children[heart] if first < i < last and not (self.mark[i] < 1 or children[i])
                      and self.chars[i] > self.linked[i]}
        texts = {i for i in path if i == heart or own[i] >= max(size, 1)}
        for below, above in zip(path[article:], path[article + 1:], strict=False):
            whole |= {i for i in children[above] if i != below and i not in frame and belongs(i, below)}
        on_path = set(path)
        for i in range(n):
            if parent[i] in whole and (i in on_path or self.mark[i] == 1 or stands_out(i)):
                whole.add(i)
        return whole | texts


def main_text(html: str | None) -> str:
    """Article text of a page: one line per block, white space runs as one space; empty if there is none."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    inside, lines, line = page.chosen(), [], []
    for block, text in [*page.pieces, (0, "")]:
        if text and block in inside:
            line.append(text)
        elif not text and line:
            lines.append(" ".join("".join(line).split()))
            line = []
    return "\n".join(filter(None, lines))


def main_text_column(html: str) -> Column:
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extract(html)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each row's html and its length ``n_chars`` in code points.

    A null or empty page, or one without text, gives an empty text.  Columns
    of those names are replaced, all others and repeated rows stay.
    """
    return pages.withColumn("text", main_text_column(html_col)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
