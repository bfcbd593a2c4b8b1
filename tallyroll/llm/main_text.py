"""Main text of web pages by a tree-structured graphical model.

The elements of a page form a tree. Each element is either part of the article
or not. How likely that is depends on what the element looks like (tag, class
and id words, amount of text, share of text in links) and on its parent: parts
of an article mostly hold more of the article, menus hold more menu. Sum-product
messages from the leaves up and from the root down give every element's exact
probability under both, and the text of elements above one half is kept.

The model's tables are counts over labelled pages (see ``labelled_pages``).

Scripts, styles, templates, form controls and the head never show as text.
Unclosed and misplaced tags are mended the way browsers do for paragraphs,
lists and tables. A null, empty or textless page gives an empty text; a page
without any element is all main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm import labelled_pages
from tallyroll.llm.storage import pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template select textarea button svg iframe object "
                   "title option".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Hidden elements that stand inside a line of text.
EMBEDDED = HIDDEN - {"head", "title", "option"}
IN_HEAD = frozenset("base link meta title script style noscript template".split())
FOREIGN = frozenset({"svg", "math"})
# A start tag of the key closes open elements of the values, up to the nearest container.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CONTAINERS = frozenset("html body article main section aside nav header footer div form table ul ol dl "
                       "blockquote figure fieldset details".split())
# Parts of lists and tables say little by themselves and go with the whole.
PARTS = frozenset("li dt dd tr td th thead tbody tfoot".split())
NAME_WORD = re.compile(r"[a-z]+")


class Element:
    """A block element; text of inline elements belongs to the block around them."""

    __slots__ = ("tag", "names", "parent", "text", "chars", "links", "label")

    def __init__(self, tag: str, names: str, parent: int, label: int | None) -> None:
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.text: list[tuple[int, str]] = []
        self.chars = self.links = 0


class PageTree(HTMLParser):
    """Builds ``elements`` in page order; element 0 is the page. Parents precede children."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", "", -1, 0)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.in_link = self.order = 0

    def _close(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.hidden -= tag in HIDDEN
            self.in_link -= tag == "a"
        del self.open[index:]

    def _leave_head(self) -> None:
        """The end tags of the head and what is in it may be missing."""
        for i, (name, _) in enumerate(self.open[:3]):
            if name == "head":
                self._close(i)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.handle_data(" ")
            return
        if self.hidden:
            self.open.append((tag, self.open[-1][1]))
            self.hidden += tag in HIDDEN
            self.in_link += tag == "a"
            return
        if tag in ("html", "body") and any(name == tag for name, _ in self.open[1:]):
            return
        if tag not in INLINE and tag not in EMBEDDED:
            closing = CLOSES.get(tag, {"p"})
            for i in range(len(self.open) - 1, 0, -1):
                name = self.open[i][0]
                if name in closing:
                    self._close(i)
                    if name != "p":
                        break
                elif name in CONTAINERS and name != tag:
                    break
        parent = self.open[-1][1]
        if tag not in INLINE and tag not in HIDDEN:
            found = dict(attrs)
            label = self.elements[parent].label
            label = 1 if labelled_pages.MAIN in found else 0 if labelled_pages.OTHER in found else label
            names = f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}"
            self.elements.append(Element(tag, names.lower(), parent, label))
            parent = len(self.elements) - 1
        self.open.append((tag, parent))
        self.hidden += tag in HIDDEN
        self.in_link += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only drawings and formulas end with a slash; elsewhere it means nothing."""
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or any(name in FOREIGN for name, _ in self.open):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                self._close(i)
                return
            if tag in INLINE and name not in INLINE:
                return
            if name in CONTAINERS and tag not in CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._leave_head()
        if self.hidden or not data:
            return
        self.order += 1
        element = self.elements[self.open[-1][1]]
        element.text.append((self.order, data))
        size = len(data.strip())
        element.chars += size
        element.links += size if self.in_link else 0


def page_elements(html: str | None) -> list[Element]:
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    return tree.elements


def features(elements: Sequence[Element]) -> list[list[str]]:
    """What each element looks like; sizes include the elements inside it."""
    chars = [element.chars for element in elements]
    links = [element.links for element in elements]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        links[elements[i].parent] += links[i]
    found = []
    for i, element in enumerate(elements):
        share = 4 * links[i] // max(chars[i], 1)
        size = min(chars[i].bit_length() // 3, 3)
        looks = [] if element.tag in PARTS else [f"<{element.tag}> links {share}", f"size {size}"]
        found.append([*looks, *{f".{word}" for word in NAME_WORD.findall(element.names)}])
    return found


class ArticleModel:
    """Log-odds per feature, and the chance that an element is of the article given its parent."""

    def __init__(self, pages: Sequence[str], smoothing: float = 0.5) -> None:
        seen, given = (Counter(), Counter()), Counter()
        totals = [0, 0]
        for page in pages:
            elements = page_elements(page)
            for element, looks in list(zip(elements, features(elements)))[1:]:
                totals[element.label] += 1
                seen[element.label].update(looks)
                if element.parent > 0:
                    given[elements[element.parent].label, element.label] += 1
        self.odds = {look: math.log((seen[1][look] + smoothing) / (totals[1] + 2 * smoothing))
                     - math.log((seen[0][look] + smoothing) / (totals[0] + 2 * smoothing))
                     for look in {*seen[0], *seen[1]}}
        self.given = [[(given[p, c] + smoothing) / (given[p, 0] + given[p, 1] + 2 * smoothing)
                       for c in (0, 1)] for p in (0, 1)]

    def marginals(self, elements: Sequence[Element]) -> list[float]:
        """Probability that each element is part of the article, by sum-product."""
        evidence = [1 / (1 + math.exp(-max(-30.0, min(30.0, sum(self.odds.get(x, 0.0) for x in looks)))))
                    for looks in features(elements)]
        # What surrounds the outermost element is unknown.
        below = [(0.5, 0.5), *((1 - p, p) for p in evidence[1:])]
        to_parent = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            out, main = below[i]
            message = [row[0] * out + row[1] * main for row in self.given]
            scale = message[0] + message[1]
            to_parent[i] = (message[0] / scale, message[1] / scale)
            parent = elements[i].parent
            out, main = below[parent][0] * to_parent[i][0], below[parent][1] * to_parent[i][1]
            below[parent] = (out / (out + main), main / (out + main))
        belief = [below[0]] * len(elements)
        for i in range(1, len(elements)):
            parent = belief[elements[i].parent]
            rest = [parent[k] / max(to_parent[i][k], 1e-300) for k in (0, 1)]
            total = rest[0] + rest[1]
            out, main = (below[i][c] * sum(rest[k] / total * self.given[k][c] for k in (0, 1))
                         for c in (0, 1))
            belief[i] = (out / (out + main), main / (out + main))
        return [main for _, main in belief]

    def main_text(self, html: str | None) -> str:
        """Blocks of the article in page order, white space folded, joined by an empty line."""
        elements = page_elements(html)
        chances = self.marginals(elements) if len(elements) > 1 else [1.0]
        pieces = sorted((order, i, data) for i, (element, chance) in
                        enumerate(zip(elements, chances)) if chance > 0.5
                        for order, data in element.text)
        blocks: list[list[str]] = []
        last = None
        for order, i, data in pieces:
            if last is None or last != (i, order - 1):
                blocks.append([])
            blocks[-1].append(data)
            last = (i, order)
        texts = (" ".join("".join(block).split()) for block in blocks)
        return "\n\n".join(text for text in texts if text)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      labelled: Sequence[str] | None = None) -> DataFrame:
    """One row per page: its id and ``text``. ``labelled`` pages replace the built-in ones."""
    model = ArticleModel(labelled_pages.pages() if labelled is None else labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([model.main_text(html.as_py()) for html in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])

    picked = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
