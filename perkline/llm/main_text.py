"""The main text of web pages by composite text density.

A page becomes a tree without what is never article text: scripts, styles, menus,
headers, footers, sidebars, forms, and elements that name themselves adverts, notices or
comments. Names that only mention such a thing, as in ``has-sidebar`` or ``comments-open``,
may stand on a wrapper: those elements stay if they hold most of what is left of the page. For each element the density is its characters per tag, lowered by the share
of its characters and tags that belong to links. The element whose children's densities
have the largest sum holds the article, together with the ``article`` or ``main`` element
around it. Elsewhere, elements at least as dense as the thinnest one on the way from the
body to it are kept too.

White space inside a block becomes one space; blocks stand on lines of their own. A null
or empty page, or one without such text, gives an empty text. Unclosed and stray tags are
repaired as browsers do in simple cases, inside left-out elements as well. Rows are independent of each other.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S
)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
DROPPED = RAW | {"nav", "header", "footer", "aside", "form", "head", "button", "select", "menu", "dialog", "svg", "object"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
#: An element of these kinds ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
#: Words in class, id or role that name something beside the article.
ASIDE = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navigation|navbar|menu|breadcrumbs?|sidebar|"
    r"complementary|footer|contentinfo|header|masthead|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|disqus|respond|share|social|related|search|toolbar|pagination|pager)(?:$|[_-])",
    re.I,
)
STOPS = BLOCKS | DROPPED


class Node:
    __slots__ = (
        "tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "dropped", "doubtful", "stop", "depth"
    )

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        # The innermost block that this element is or lies in, and how many there are around it.
        self.stop = self if tag in STOPS or parent is None else parent.stop
        self.depth = (parent.depth if parent else 0) + (tag in BLOCKS)
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def is_aside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is left out, and whether its name only hints at it."""
    if tag in DROPPED:
        return True, False
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, False
    found = ATTRIBUTE.findall(attributes)
    if any(k.lower() == "aria-hidden" and "true" in v for k, *v in found):
        return True, False
    names = [name for k, a, b, c in found if k.lower() in ("class", "id", "role") for name in (a or b or c).split()]
    hits = [match[0] == name for name in names if (match := ASIDE.search(name))]
    return any(hits), bool(hits)


def without_asides(nodes: list[Node]) -> list[Node]:
    """Leave out doubtful elements, except those that hold most of the page's text."""
    if not any(node.doubtful for node in nodes):
        return nodes
    sizes = {id(node): sum(len(p.strip()) for p in node.parts if isinstance(p, str)) for node in nodes}
    for node in reversed(nodes):
        if node.parent is not None:
            sizes[id(node.parent)] += sizes[id(node)]
    gone, kept = set(), []
    for node in nodes:
        if node.parent is not None and id(node.parent) in gone:
            gone.add(id(node))
        elif node.doubtful and 2 * sizes[id(node)] <= sizes[id(nodes[0])]:
            gone.add(id(node))
            node.parts = [" "]
            node.tag = "hr" if node.tag in BLOCKS else "br"
        else:
            kept.append(node)
    return kept


def parse(page: str) -> list[Node]:
    """The page's elements, parents first; what never belongs to an article is left out."""
    body = Node("body", None)
    nodes, here, at = [body], body, 0
    # Open elements by tag, innermost last.
    open_tags: dict[str, list[Node]] = {"body": [body]}

    def back_to(node: Node) -> Node:
        ended = here
        while ended is not node:
            open_tags[ended.tag].pop()
            ended = ended.parent
        return node

    while True:
        match = TOKEN.search(page, at)
        text = page[at : match.start()] if match else page[at:]
        if text and not here.dropped:
            here.parts.append(html.unescape(text))
        if not match:
            return without_asides(nodes)
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        closing = bool(match[1])
        if closing:
            above = open_tags[tag][-1] if open_tags.get(tag) else None
            # An inline end tag doesn't close the block around it, unless that is left out anyway.
            if above is not None and above.parent is not None and (tag in BLOCKS or here.depth == above.depth or above.dropped):
                here = back_to(above.parent)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if here.tag == "head" and tag not in VOID:
            here = back_to(here.parent)
        if tag in ("html", "body"):
            continue
        if tag in BLOCKS:
            # A new block ends an open paragraph, with the inline elements in it.
            ends = SIBLINGS.get(tag, set()) | {"p"}
            while here.stop.tag in ends:
                here = back_to(here.stop.parent)
        if tag in VOID:
            here.parts.append(" ")
            here.tags += 1
            if tag == "hr":
                here.parts.append(Node("hr", here))
            continue
        left_out, doubtful = (True, False) if here.dropped else is_aside(tag, match[3] or "")
        if left_out:
            if not here.dropped:
                here.parts.append(Node("hr", here) if tag in BLOCKS else " ")
            # Known to its children only, so it is neither measured nor printed.
            if tag == "svg" and (match[3] or "").endswith("/"):
                continue
            here = Node(tag, here, dropped=True)
        else:
            child = Node(tag, here, doubtful=doubtful)
            here.parts.append(child)
            nodes.append(child)
            here = child
        open_tags.setdefault(tag, []).append(here)


def measure(nodes: list[Node]) -> None:
    """Fill in characters, tags, their share in links, and densities."""
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            above = node.parent
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e)
            node.density = node.chars / tags * max(math.log(node.chars / links * tags / link_tags), 0.0) / base


def selected(nodes: list[Node]) -> set[int]:
    """Ids of the elements that are kept whole."""
    sums = {id(n): sum(p.density for p in n.parts if isinstance(p, Node)) for n in nodes}
    best = max(nodes, key=lambda n: sums[id(n)] or n.density * 1e-9)
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    for place, node in enumerate(path):
        if node.tag in ("article", "main"):
            best, path = node, path[place:]
    least = min(n.density for n in path)
    on_path = {id(n) for n in path}
    beside = {id(p) for n in path[1:] for p in n.parts if isinstance(p, Node) and id(p) not in on_path and p.density >= least}
    return beside | {id(best)}


def blocks_of(body: Node, kept: set[int]) -> list[str]:
    """The kept elements' blocks in page order."""
    lines: list[list[str]] = [[]]
    # (node, next part, whether it lies in a kept element); a stack, as pages may nest deeply.
    open_nodes = [(body, 0, id(body) in kept)]
    while open_nodes:
        node, at, inside = open_nodes.pop()
        if at == 0 and node.tag in BLOCKS:
            lines.append([])
        while at < len(node.parts):
            part = node.parts[at]
            at += 1
            if isinstance(part, Node):
                open_nodes += [(node, at, inside), (part, 0, inside or id(part) in kept)]
                break
            if inside:
                lines[-1].append(part)
        else:
            if node.tag in BLOCKS:
                lines.append([])
    joined = (" ".join("".join(line).split()) for line in lines)
    return [line for line in joined if line]


def main_text(page: str | None) -> str:
    """The article of one page."""
    nodes = parse(page or "")
    measure(nodes)
    return "\n".join(blocks_of(nodes[0], selected(nodes))) if nodes[0].chars else ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(rows, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all stored pages."""
    return extract(read_table(spark, data_dir, "pages"))
