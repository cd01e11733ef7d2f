"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, reduced
when many of them are inside links.  A node's score is the sum of its
children's densities.  The node with the highest score holds the article's
paragraphs.  The region grows from there to the enclosing blocks that are still
at least as dense as the page's body, but never beyond an ``article`` or
``main`` element.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are recognised by their element, role or class and are
neither counted nor returned.  A form, or a block with such a class, that holds
nearly all of the page's text in several paragraphs is a wrapper around the
article and stays; reader comments never do.

Null and empty pages give an empty text.  A page may be cut off anywhere and
may leave elements open.  Time and memory grow with the length of a page.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
DROPPED = frozenset("aside button canvas dialog footer head input menu nav object search select svg".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Class names and ids of what isn't part of an article.
DROPPED_NAMES = re.compile(
    r"(?:ads?|advert(?:s|isement)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus_thread|footer|menu|modal|nav(?:bar|igation)?"
    r"|newsletter|notice|popup|promo|related|respond|share|sidebar|site-header|social|sponsor(?:ed)?)(?:[-_](?:area|bar|box|container|list|section|wrapper|\d+))?"
)
COMMENTS = re.compile(r"(?:comment|respond|disqus).*")
#: How much more text than the rest of the page a wrapper holds, and in how many paragraphs or headings at least.
WRAPPED, PARAGRAPHS = 3, 2
#: An element that starts closes open ones of these kinds, up to the enclosing list or table.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table".split())
NAME = re.compile(r"[a-zA-Z][^\s/>]*")
TAG_STEP = re.compile(r""">|=\s*["']""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


class _Page:
    """The page's tree as lists, one entry per element, parents first."""

    def __init__(self, text: str):
        self.parent, self.name, self.dropped = [-1], ["body"], [False]
        self.doubtful: set[int] = set()  # elements that are dropped unless they wrap the article
        self.runs: list[tuple[int, str]] = []  # (element, text); text None: a block starts or ends
        self._open, self._counts = [0], {"body": 1}
        self._parse(text)
        self._settle()

    def _start(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            return
        if name in BLOCKS and self._counts.get("p"):
            self._end("p")
        if name in CLOSES:
            for at in range(len(self._open) - 1, 0, -1):
                kind = self.name[self._open[at]]
                if kind in SCOPES:
                    break
                if kind in CLOSES[name]:
                    self._close(at)
                    break
        if name in BLOCKS or name == "br":
            self.runs.append((self._open[-1], None if name in BLOCKS else " "))
        node, up = len(self.parent), self._open[-1]
        self.parent.append(up)
        self.name.append(name)
        self.dropped.append(self.dropped[up] or self._is_dropped(name, attributes, node))
        if name not in VOID:
            self._open.append(node)
            self._counts[name] = self._counts.get(name, 0) + 1

    def _is_dropped(self, name: str, attributes: str, node: int) -> bool:
        if name in DROPPED or name in RAW or name == "header" and not (self._counts.get("article") or self._counts.get("main")):
            return True
        if name == "form":
            self.doubtful.add(node)
        if name in ("article", "main") or not attributes:
            return False
        for key, *values in ATTRIBUTE.findall(attributes):
            words = "".join(values).lower().split()
            if key.lower() == "role":
                if DROPPED_ROLES.intersection(words):
                    return True
            elif named := [word for word in words if DROPPED_NAMES.fullmatch(word)]:
                if any(map(COMMENTS.fullmatch, named)):
                    return True
                self.doubtful.add(node)
        return False

    def _settle(self) -> None:
        """Keeps the doubtful element that wraps the article, if there is one,
        and those around it; the others are dropped."""
        if not self.doubtful:
            return
        size = len(self.parent)
        chars, paragraphs, linked = [0] * size, [0] * size, [False] * size
        for node in range(1, size):
            linked[node] = linked[self.parent[node]] or self.name[node] == "a"
        for node, text in self.runs:
            if text and not self.dropped[node] and not linked[node]:
                chars[node] += len(text) - text.count(" ")
        for node in range(size - 1, 0, -1):
            if node not in self.doubtful and not self.dropped[node]:
                chars[self.parent[node]] += chars[node]
                paragraphs[self.parent[node]] += paragraphs[node] + (self.name[node] in ("p", "h1", "h2"))
        wrapper = max(self.doubtful, key=lambda node: (chars[node], -node))
        if chars[wrapper] > WRAPPED * chars[0] and paragraphs[wrapper] >= PARAGRAPHS:
            while wrapper > 0:
                self.doubtful.discard(wrapper)
                wrapper = self.parent[wrapper]
        for node in range(1, size):
            self.dropped[node] = self.dropped[node] or self.dropped[self.parent[node]] or node in self.doubtful

    def _close(self, at: int) -> None:
        for node in self._open[at:]:
            self._counts[self.name[node]] -= 1
            if self.name[node] in BLOCKS:
                self.runs.append((node, None))
        del self._open[at:]

    def _end(self, name: str) -> None:
        if name == "body" or not self._counts.get(name):
            return
        at = len(self._open) - 1
        while self.name[self._open[at]] != name:
            at -= 1
        self._close(at)

    def _parse(self, text: str) -> None:
        at, unclosed = 0, set()
        while at < len(text):
            tag = text.find("<", at)
            if tag < 0:
                self.runs.append((self._open[-1], text[at:]))
                return
            if tag > at:
                self.runs.append((self._open[-1], text[at:tag]))
            if text.startswith("<!--", tag):
                end = text.find("-->", tag + 2)
                at = len(text) if end < 0 else end + 3
                continue
            closing = text.startswith("/", tag + 1)
            name = NAME.match(text, tag + 1 + closing)
            if not name:
                if closing or text[tag + 1 : tag + 2] in ("!", "?"):
                    end = text.find(">", tag)
                    at = len(text) if end < 0 else end + 1
                else:
                    self.runs.append((self._open[-1], "<"))
                    at = tag + 1
                continue
            end = name.end()
            while (step := TAG_STEP.search(text, end)) and step[0] != ">":
                quote = step[0][-1]
                close = -1 if quote in unclosed else text.find(quote, step.end())
                if close < 0:
                    unclosed.add(quote)
                end = step.end() if close < 0 else close + 1
            if not step:
                return
            at, kind = step.end(), name[0].lower()
            if closing:
                self._end(kind)
                continue
            self._start(kind, text[name.end() : step.start()])
            if kind in RAW:
                end = re.compile(rf"</{kind}(?=[\s/>])", re.I).search(text, at)
                at = end.start() if end else len(text)


def _best_region(page: _Page) -> int:
    """The element that holds the article."""
    size = len(page.parent)
    chars, tags, link_chars, link_tags, blocks = ([0] * size for _ in range(5))
    linked = [False] * size
    for node in range(1, size):
        linked[node] = linked[page.parent[node]] or page.name[node] == "a"
    for node, text in page.runs:
        if text and not page.dropped[node]:
            chars[node] += (length := len(text) - text.count(" "))
            link_chars[node] += length * linked[node]
    for node in range(size - 1, 0, -1):
        up = page.parent[node]
        if not page.dropped[node]:
            chars[up] += chars[node]
            link_chars[up] += link_chars[node]
            tags[up] += tags[node] + 1
            link_tags[up] += link_tags[node] + linked[node]
            blocks[up] += page.name[node] in BLOCKS
    link_share = link_chars[0] / max(1, chars[0])

    def density(node: int) -> float:
        c, t, lc, lt = chars[node], max(1, tags[node]), link_chars[node], link_tags[node]
        if not c:
            return 0.0
        base = math.log(c / max(1, c - lc) * lc + link_share * c + math.e)
        return c / t * max(0.0, math.log(max(1.0, c / max(1, lc) * t / max(1, lt)))) / base

    densities = [0.0 if page.dropped[node] else density(node) for node in range(size)]
    scores = [0.0] * size
    for node in range(1, size):
        scores[page.parent[node]] += densities[node]
    best = max(range(size), key=lambda node: (scores[node] if blocks[node] and not page.dropped[node] else -1.0, -node))
    path = [best]
    while path[-1] > 0:
        path.append(page.parent[path[-1]])
    for node in path:
        if page.name[node] in ("article", "main"):
            return node
    for node in path[1:-1]:
        if densities[node] < densities[0]:
            break
        best = node
    return best


def main_text(source: str | None) -> str:
    """The article's blocks in page order, two line feeds between them."""
    page = _Page(source or "")
    region = _best_region(page)
    inside = [False] * len(page.parent)
    for node in range(len(inside)):
        inside[node] = node == region or node > region and inside[page.parent[node]]
    blocks, block = [], []
    for node, text in [*page.runs, (0, None)]:
        if text is None:
            if words := html.unescape("".join(block)).split():
                blocks.append(" ".join(words))
            block = []
        elif inside[node] and not page.dropped[node]:
            block.append(text)
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of it."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = T.StructType([pages.schema[c] for c in kept] + [T.StructField(text_col, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [main_text(x.as_py()) for x in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(texts, pa.string())], names=schema.fieldNames())

    return pages.select(*kept, html_col).mapInArrow(extract, schema)
