"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text. A classifier weighs the evidence of each block
(the elements around it by tag, class and id, its length, its links) and gives it the
cost of being called content or boilerplate. These are the capacities of edges from
the source and to the sink. Blocks that follow each other and blocks of one parent are
joined by smoothness edges, the stronger the closer they stand in the document tree.
Both kinds are of one size, so a block that tells little goes with its surroundings. The
minimum cut, found by maximum flow, is the labelling with the lowest total cost; blocks
on the source's side are content.

Time and memory grow with a page's length, however deep its elements are nested.

Defined results: a null or empty page has an empty text; character references are
decoded, white space inside a block becomes one space, blocks are joined by one
newline in page order; repeated rows give repeated results; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_SAME = set("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())

BOILERPLATE_ELEMENTS = set("nav footer aside form header menu dialog button select fieldset head".split())
CONTENT_ELEMENTS = {"article", "main"}
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies discussion disqus dialog footer form gdpr header menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted related reply replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# In front of another word these may as well name content, as in "form-guide".
AMBIGUOUS_NAMES = set("banner form header menu notice notices related response search share widget".split())
CONTENT_NAMES = set("article content entry main post story".split())

# Evidence for content (positive) and boilerplate (negative), and the cost of separating neighbours.
BOILERPLATE, AMBIGUOUS, CONTENT, OUTSIDE = -6.0, -2.0, 3.0, -3.0
UNMARKED, LINKED, SMOOTHNESS = -0.75, -3.0, 3.0


@dataclass
class Element:
    """An element of the page, the text inside it and what it tells about that text."""

    parent: int
    depth: int
    tag: str
    evidence: float
    in_content: bool
    held: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, and the innermost element that holds it."""

    element: int
    text: str
    linked: int


def element_evidence(tag: str, attributes: str, in_content: bool) -> float:
    """How much an element speaks for content (positive) or boilerplate (negative)."""
    if tag in ("html", "body"):
        return 0.0
    # An article may have a header of its own, which belongs to it.
    if tag in BOILERPLATE_ELEMENTS and not (tag == "header" and in_content):
        return BOILERPLATE
    names = [re.findall(r"[a-z]+", name) for found in NAMED.findall(attributes) for name in "".join(found).lower().split()]
    telling = {word for name in names for word in name if word not in AMBIGUOUS_NAMES or word == name[-1]}
    if telling & BOILERPLATE_NAMES:
        return BOILERPLATE
    if tag in CONTENT_ELEMENTS or telling & CONTENT_NAMES:
        return CONTENT
    return AMBIGUOUS if any(word in AMBIGUOUS_NAMES for name in names for word in name) else 0.0


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, each behind its parent, and its blocks of text in order."""
    elements = [Element(0, 0, "", 0.0, False)]
    blocks: list[Block] = []
    opened = [0]
    places: dict[str, list[int]] = {}
    pieces: list[str] = []
    linked = at = 0
    in_link = False

    def finish() -> None:
        nonlocal pieces, linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            blocks.append(Block(opened[-1], text, linked))
            elements[opened[-1]].held += len(text)
        pieces, linked = [], 0

    def close_from(place: int) -> None:
        while len(opened) > place:
            places[elements[opened.pop()].tag].pop()

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at : token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE:
            continue
        finish()
        if closing:
            if places.get(tag):
                close_from(places[tag][-1])
        elif tag not in VOID:
            # The first element of the body ends a head that was left open.
            if elements[opened[-1]].tag == "head" or tag in CLOSED_BY_SAME and elements[opened[-1]].tag == tag:
                close_from(len(opened) - 1)
            around = elements[opened[-1]]
            evidence = element_evidence(tag, attributes, around.in_content)
            elements.append(Element(opened[-1], around.depth + 1, tag, evidence, around.in_content or evidence > 0))
            places.setdefault(tag, []).append(len(opened))
            opened.append(len(elements) - 1)
    pieces.append(page[at:])
    finish()
    return elements, blocks


def surroundings(elements: list[Element]) -> list[float]:
    """What the elements around each place tell: the innermost clear one, and doubtful ones inside it."""
    for element in reversed(elements[1:]):
        elements[element.parent].held += element.held
    total = elements[0].held
    found = [0.0]
    for element in elements[1:]:
        # A form around most of the page's text is its frame and tells nothing.
        own = 0.0 if element.tag == "form" and 2 * element.held > total else element.evidence
        outer = found[element.parent]
        found.append(outer + own if own == AMBIGUOUS and outer > 0 else own or outer)
    return found


def steps_apart(elements: list[Element], a: int, b: int) -> int:
    """Steps between two elements in the document tree."""
    steps = 0
    while a != b:
        if elements[a].depth < elements[b].depth:
            a, b = b, a
        a, steps = elements[a].parent, steps + 1
    return steps


def minimum_cut(capacity: list[dict[int, float]], source: int, sink: int) -> set[int]:
    """Nodes on the source's side of a minimum cut; `capacity` becomes the residual graph."""
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for other, left in capacity[node].items():
                if left > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return set(level)
        untried = [iter(list(edges)) for edges in capacity]
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                flow = min(capacity[a][b] for a, b in zip(path, path[1:], strict=False))
                for a, b in zip(path, path[1:], strict=False):
                    capacity[a][b] -= flow
                    capacity[b][a] = capacity[b].get(a, 0.0) + flow
                full = next(i for i, (a, b) in enumerate(zip(path, path[1:], strict=False)) if capacity[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            onward = next((n for n in untried[node] if capacity[node][n] > 1e-9 and level.get(n) == level[node] + 1), None)
            if onward is None:
                path.pop()
            else:
                path.append(onward)


def block_costs(elements: list[Element], blocks: list[Block]) -> list[float]:
    """The classifier: what calling each block boilerplate costs, less what calling it content does."""
    around = surroundings(elements)
    # Without any article or main element, length and links must decide.
    marked = any(around[block.element] > 0 for block in blocks)
    costs = []
    for block in blocks:
        prose = min(len(block.text) / 100, 2.0) + LINKED * (2 * block.linked > len(block.text))
        told = around[block.element]
        # Inside an article, a short or linked line is as good as a long one.
        costs.append(told + max(prose, 0.0) if told else prose + (OUTSIDE if marked else UNMARKED))
    return costs


def smoothness_edges(elements: list[Element], blocks: list[Block]) -> dict[tuple[int, int], float]:
    """What it costs to label two blocks differently, for neighbours in the page and under one parent."""
    edges = {}
    last_under: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = elements[block.element].parent
        for other in {i - 1, last_under.get(parent, -1)} - {-1}:
            edges[other, i] = SMOOTHNESS / (1 + steps_apart(elements, blocks[other].element, block.element))
        last_under[parent] = i
    return edges


def content_blocks(costs: list[float], edges: dict[tuple[int, int], float]) -> set[int]:
    """The blocks that the cheapest labelling calls content."""
    source, sink = len(costs), len(costs) + 1
    capacity: list[dict[int, float]] = [{} for _ in range(len(costs) + 2)]
    for i, cost in enumerate(costs):
        # What both terminals would take flows through at once, so one edge is left.
        capacity[source][i], capacity[i][source] = max(cost, 0.0), 0.0
        capacity[i][sink], capacity[sink][i] = max(-cost, 0.0), 0.0
    for (a, b), cost in edges.items():
        capacity[a][b] = capacity[b][a] = cost
    return minimum_cut(capacity, source, sink) - {source}


def main_text(page: str | None) -> str:
    """The page's content blocks, one per line."""
    elements, blocks = parse(page or "")
    content = content_blocks(block_costs(elements, blocks), smoothness_edges(elements, blocks))
    return "\n".join(block.text for i, block in enumerate(blocks) if i in content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, its main text and n_chars, the text's length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{base.rstrip('/')}/pages.parquet"))
