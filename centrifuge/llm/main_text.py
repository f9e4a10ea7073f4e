"""Main text of web pages, by a tree-structured graphical model over the page's elements.

Every block element is a node that either belongs to the article or does not.  Its tag,
names and text speak for one or the other, and so does its parent.  Sum-product messages
pass up the tree and down again and give each element's probability of being article.  The
model is trained on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

from pyspark.sql import DataFrame, functions as F

from centrifuge.llm.frames import text_udf
from centrifuge.llm.page_layouts import labelled_pages

#: Elements that run along inside a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements without content, and elements whose text is never shown as text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("applet audio button canvas datalist head iframe map math noscript object script select style svg template textarea title video".split())
#: Elements that announce what they hold, like those with a class, id or role; others mostly follow their parent.
LANDMARKS = set("article aside dialog footer form header main menu nav section".split())
#: An element of the first kind ends an open one of the second kind, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "body": ({"head"}, set())}


@dataclass
class Element:
    """A block element: its parent's number, what it is called, and how much text and link text it holds."""

    parent: int
    tag: str
    names: frozenset[str]
    hidden: bool
    words: int = 0
    linked: int = 0
    label: int = 0


@lru_cache(4096)
def _names(*values: str | None) -> frozenset[str]:
    """The lower-case words in an element's class, id and role."""
    spaced = re.sub("([a-z])([A-Z])", r"\1 \2", " ".join(filter(None, values)))
    return frozenset(re.findall("[a-z]+", spaced.lower()))


@dataclass
class _PageReader(HTMLParser):
    """Reads a page into elements in page order and pieces of text, each with the number of its element."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "", frozenset(), False)])
    pieces: list[tuple[int, list[str]]] = field(default_factory=lambda: [(0, [])])
    open_: list[int] = field(default_factory=lambda: [0])
    depths: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))
    links: int = 0

    def __post_init__(self):
        super().__init__(convert_charrefs=True)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.pieces[-1][1].append(" ")
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        ends, within = ENDS.get(tag, ({"p"}, {"table", "button", "object"}))
        self._close(ends, within)
        if tag in ENDS:
            self._close({"p"}, within | ends)
        if tag != "hr":
            values = dict(attrs)
            parent = self.elements[self.open_[-1]]
            names = _names(values.get("class"), values.get("id"), values.get("role")) if attrs else frozenset()
            label = 1 if "data-main" in values else 0 if "data-skip" in values else parent.label
            self.depths[tag].append(len(self.open_))
            self.open_.append(len(self.elements))
            self.elements.append(Element(self.open_[-2], tag, names, parent.hidden or tag in HIDDEN, label=label))
        self._new_piece()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self.links -= 1

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            self._close({tag}, set())
            self._new_piece()

    def handle_data(self, data):
        element = self.elements[self.open_[-1]]
        if not element.hidden:
            self.pieces[-1][1].append(data)
            count = len(data.split())
            element.words += count
            element.linked += count if self.links else 0

    def _close(self, tags, within):
        """End the innermost open element of ``tags`` and all inside it, unless one of ``within`` lies between."""
        deepest = lambda names: max((self.depths[name][-1] for name in names if self.depths[name]), default=0)
        depth = deepest(tags)
        if depth and depth >= deepest(within):
            for element in self.open_[depth:]:
                self.depths[self.elements[element].tag].pop()
            del self.open_[depth:]
            self.links = 0

    def _new_piece(self):
        self.pieces.append((self.open_[-1], []))


def read_page(html: str) -> tuple[list[Element], list[tuple[int, list[str]]]]:
    """The elements of a page, with the text below each counted, and its pieces of text in page order."""
    reader = _PageReader()
    reader.feed(html)
    reader.close()
    reader.elements[0].tag = "page" if len(reader.elements) > 1 else "text"
    reader.elements[0].label = int(all(element.label for element in reader.elements[1:] if element.parent == 0))
    for element in reversed(reader.elements[1:]):
        reader.elements[element.parent].words += element.words
        reader.elements[element.parent].linked += element.linked
    return reader.elements, reader.pieces


def _evidence(element: Element) -> list[str]:
    """What can be seen of an element: its tag, its names, its amount of text and the share of links in it."""
    share = 4 * element.linked // element.words if element.words else -1
    return [f"tag {element.tag}", f"words {element.words.bit_length() // 2}", f"links {share}", *(f"name {n}" for n in element.names)]


def _is_marked(element: Element) -> int:
    return int(bool(element.names) or element.tag in LANDMARKS)


@dataclass(frozen=True)
class PageModel:
    """Log-odds of each piece of evidence, and probabilities ``follows[marked][parent][child]`` along an edge.

    ``marked`` is 1 for elements that announce what they hold.
    """

    evidence: dict[str, float]
    follows: list[list[list[float]]]
    first: float

    def probabilities(self, elements: list[Element]) -> list[float]:
        """Each element's probability of belonging to the article, by one pass up and one down the tree."""
        edges = [self.follows[_is_marked(x)] for x in elements]
        odds = [math.exp(max(-30.0, min(30.0, sum(self.evidence.get(e, 0.0) for e in _evidence(x))))) for x in elements]
        below = [1.0] * len(elements)
        up = [1.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            own = odds[i] * below[i]
            (stay_out, enter), (leave, stay_in) = edges[i]
            up[i] = (leave + stay_in * own) / (stay_out + enter * own)
            parent = elements[i].parent
            below[parent] = min(1e60, max(1e-60, below[parent] * up[i]))
        belief = [0.0] * len(elements)
        belief[0] = self.first / (1 - self.first) * odds[0] * below[0]
        for i in range(1, len(elements)):
            above = belief[elements[i].parent] / up[i]
            (stay_out, enter), (leave, stay_in) = edges[i]
            belief[i] = min(1e60, (enter + stay_in * above) / (stay_out + leave * above) * odds[i] * below[i])
        return [b / (1 + b) for b in belief]


def train(pages: list[str]) -> PageModel:
    """Count evidence and parent-child pairs in pages labelled with ``data-main`` and ``data-skip``.

    A page is article itself if all outermost elements are, or if it has none.
    """
    seen = defaultdict(lambda: [0.5, 0.5])
    total, roots = [1.0, 1.0], [1.0, 1.0]
    edges = [[[1.0, 1.0], [1.0, 1.0]] for _ in range(2)]
    for page in pages:
        elements, _ = read_page(page)
        roots[elements[0].label] += 1
        for element in elements:
            if element.parent >= 0:
                edges[_is_marked(element)][elements[element.parent].label][element.label] += 1
            total[element.label] += 1
            for item in _evidence(element):
                seen[item][element.label] += 1
    evidence = {item: math.log(yes / total[1]) - math.log(no / total[0]) for item, (no, yes) in seen.items()}
    follows = [[[n / sum(row) for n in row] for row in kind] for kind in edges]
    return PageModel(evidence, follows, roots[1] / sum(roots))


def main_text(html: str, model: PageModel) -> str:
    """The article of a page: white space in a block becomes one space, and so do the borders between blocks."""
    elements, pieces = read_page(html)
    article = [p > 0.5 for p in model.probabilities(elements)]
    blocks = (" ".join("".join(parts).split()) for element, parts in pieces if parts and article[element])
    return " ".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Per page ``page_id, url, text``; a null or empty ``html`` has an empty text.

    Without a ``model``, one is trained on the built-in labelled layouts.  Whole pages are read,
    rows are treated one by one, and other columns are ignored.
    """
    model = model or train(labelled_pages())
    extract = text_udf(lambda html: (main_text(html.decode(errors="replace"), model),), "text string")
    return pages.select("page_id", "url", extract("html").alias("main")).select("page_id", "url", "main.text")
