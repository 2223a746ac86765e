"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A classifier looks at each block by itself
and says what it would cost to call it content and what to call it boilerplate:
by the elements and names around it, its length, sentences, links and notices.
Blocks next to each other, and blocks under the same parent element, usually
belong together, so separating them costs something too.  The labelling with
the lowest total cost is a minimum cut between the two labels, which a maximum
flow finds.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # Quotes matter only after an equals sign; elsewhere they are stray.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
WHITE_SPACE = re.compile(r"[ \t\n\r\f\v]+")

# Elements that stay within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end is implied by the next one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# Elements that hold boilerplate, and those that hold the article.  A form may also
# wrap a whole page, so content inside it counts again.
BOILERPLATE_ELEMENTS = frozenset("nav footer aside button select menu dialog head iframe".split())
CONTENT_ELEMENTS = frozenset(("article", "main"))
# Elements whose names are about the page, and those whose id is a link target.
WRAPPERS = frozenset(("html", "body"))
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre figure".split())

# Words at the start or end of a class, id or role name that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright footer legal login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promos promotion related search share sharing sidebar social sponsor sponsored sponsors subscribe "
    "toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
# Words of a name that then describes a layout or a setting instead.
LAYOUT_NAMES = frozenset(
    "no not has have with without is open opened closed on off enabled disabled content main article body wrap wrapper".split()
)
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Short texts that are notices unless they stand within an article.
NOTICE = re.compile(
    r"(?:\u00a9|\(c\)\s|copyright\b|all rights reserved|(?:we|this (?:web)?site|our (?:web)?site) uses? cookies|by continuing to )",
    re.IGNORECASE,
)
NOTICE_LENGTH = 300
NOTICED = 5.0

# What the surroundings of a block say, as costs of going against them.
SURE = 12.0
NAMED = 6.0
IN_FORM = 5.0
# What the block itself says.
LINKS = 3.0
TEXT = 1.0
SENTENCES = 2.0
LONG = 200
# Costs of separating two blocks.
NEXT_TO = 0.5
SAME_PARENT = 1.0


@dataclass
class Block:
    """A run of text between block-level tags."""

    parent: int
    region: float  # what its surroundings say: above 0 for content, below for boilerplate
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return WHITE_SPACE.sub(" ", unescape("".join(self.parts))).strip(" ")


def _named(name: str, attributes: str) -> float:
    """What the class, id and role names of an element say."""
    said = 0.0
    for kind, value in NAMES.findall(attributes) if name not in WRAPPERS else ():
        if kind.lower() == "id" and name in TEXT_ELEMENTS:
            continue
        for one in value.strip("\"'").lower().split():
            words = re.split(r"[_-]+", one)
            ends = {words[0], words[-1]}
            if LAYOUT_NAMES.isdisjoint(words) and (name not in CONTENT_ELEMENTS or len(words) == 1):
                if ends & COMMENT_NAMES:
                    return -SURE
                if ends & BOILERPLATE_NAMES:
                    said = -NAMED
            if said == 0 and ends & CONTENT_NAMES:
                said = NAMED
    return said


def _region(name: str, attributes: str, parent: float) -> float:
    """What an element says about the text inside it, given what its parent says."""
    if parent == -SURE or name in BOILERPLATE_ELEMENTS or (name == "header" and parent <= 0):
        return -SURE
    named = _named(name, attributes)
    if named < 0:
        return min(named, parent)
    if name in CONTENT_ELEMENTS:
        return NAMED
    if name == "form":
        return min(parent, -IN_FORM)
    return NAMED if named > 0 and parent in (0, -IN_FORM) else parent


@dataclass(frozen=True)
class Element:
    """An open element; inline ones mostly take number and region from their parent."""

    name: str
    attributes: str
    number: int
    region: float


class _OpenElements:
    """The elements that are open at one place of a page, outermost first."""

    def __init__(self) -> None:
        self.stack = [Element("", "", 0, 0.0)]

    def start(self, name: str, attributes: str, number: int) -> None:
        parent = self.stack[-1]
        region = _region(name, attributes, parent.region)
        if name in INLINE and (region >= 0 or parent.region < 0):
            number, region = parent.number, parent.region
        self.stack.append(Element(name, attributes, number, region))

    def end(self, name: str) -> None:
        """Closes the innermost element of a name and what is open inside it.

        Blocks that begin inside an inline element and outlast it stay open, and
        from then on belong to the region around it.
        """
        depth = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].name == name), 0)
        if not depth:
            return
        inside = self.stack[depth + 1 :] if name in INLINE else []
        del self.stack[depth:]
        for element in dropwhile(lambda element: element.name in INLINE, inside):
            self.start(element.name, element.attributes, element.number)

    def end_implied(self, name: str) -> None:
        """Closes the innermost block if it has this name."""
        depth = next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].name not in INLINE)
        if self.stack[depth].name == name:
            del self.stack[depth:]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in page order, those without text left out."""
    found: list[Block] = []
    elements = _OpenElements()
    count, links, at = 0, 0, 0
    block = Block(0, 0.0)

    def close() -> None:
        nonlocal block
        if block.parts and block.text:
            found.append(block)
        block = Block(elements.stack[-1].number, elements.stack[-1].region)

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.linked += len(text) if links else 0

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or (name in INLINE and name in VOID):
            continue
        if name == "a":
            if links and not token[2]:
                elements.end(name)  # links do not nest
            links = 0 if token[2] else 1
        if token[2]:
            elements.end(name)
        elif name not in VOID:
            if name in SELF_CLOSING:
                elements.end_implied(name)
            count += 1
            elements.start(name, token[4], count)
        if name not in INLINE or elements.stack[-1].region != block.region:
            close()
    add(html[at:])
    close()
    return found


def costs(block: Block) -> tuple[float, float]:
    """What calling the block boilerplate costs, and what calling it content."""
    text = block.text
    sentences = SENTENCES * min(1.0, len(text) / LONG) if re.search(r"[.!?\u2026\u3002]", text) else 0.0
    notice = NOTICED if len(text) <= NOTICE_LENGTH and NOTICE.match(text) else 0.0
    keep = TEXT + sentences + max(0.0, block.region)
    drop = LINKS * min(1.0, block.linked / len(text)) + notice + max(0.0, -block.region)
    return keep, drop


def minimum_cut(keep: list[float], drop: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it stays on the content side of a minimum cut.

    ``keep`` and ``drop`` are the capacities from the source and to the sink;
    edges hold the cost of separating two nodes.  Flow is pushed along shortest
    paths, level by level.
    """
    size = len(keep)
    source, sink = size, size + 1
    ends: list[int] = []
    left: list[float] = []
    out: list[list[int]] = [[] for _ in range(size + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            out[start].append(len(ends))
            ends.append(end)
            left.append(capacity)

    for node in range(size):
        # What can flow straight through a node never crosses an edge.
        straight = min(keep[node], drop[node])
        if keep[node] > straight:
            link(source, node, keep[node] - straight, 0.0)
        elif drop[node] > straight:
            link(node, sink, drop[node] - straight, 0.0)
    for a, b, weight in edges:
        link(a, b, weight, weight)

    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in out[node]:
                if left[edge] > 1e-9 and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(size)]
        tried = [0] * (size + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(left[edge] for edge in path)
                for edge in path:
                    left[edge] -= flow
                    left[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if left[edge] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(out[node]):
                edge = out[node][tried[node]]
                if left[edge] > 1e-9 and level[ends[edge]] == level[node] + 1:
                    path.append(edge)
                    node = ends[edge]
                else:
                    tried[node] += 1
            elif path:
                node = ends[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str) -> str:
    """The page's content blocks in page order, joined by one space.

    Character references are decoded and white space within a block becomes one
    space.  A page without content gives an empty text.
    """
    page = blocks(html)
    edges = [(i, i + 1, NEXT_TO) for i in range(len(page) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(page):
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    pairs = [costs(block) for block in page]
    content = minimum_cut([keep for keep, _ in pairs], [drop for _, drop in pairs], edges)
    return " ".join(block.text for block, kept in zip(page, content) if kept)


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html or "") for html in pages.to_pylist()], pa.string())


def extract(html: Column) -> Column:
    """Main text of an HTML column; NULL counts as an empty page."""
    return _main_text(html)
