"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text. A linear classifier over a block's
surroundings, links and wording gives the cost of calling it content and the
cost of calling it boilerplate; these are its capacities to the two terminals.
Blocks that follow each other or share a parent element are tied by smoothness
edges. The minimum cut is the labelling with the least total cost, and the
blocks on the content side are the page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table

MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
# What follows a tag's name. A quote holds a value only after an equals sign; elsewhere it is a character like any other.
REST_OF_TAG = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
# Elements whose whole content is no text of the page. Those of RAW hold plain characters, which may look like tags.
RAW = {"script", "style", "noscript", "iframe", "title", "textarea"}
SILENT = RAW | {"template", "svg", "object", "select", "button"}
END_TAGS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in SILENT}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
# An element that ends when the next of its kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog", "fieldset"}
ARTICLE_TAGS = {"article", "main"}
# Elements whose attributes don't count.
PAGE_TAGS = ARTICLE_TAGS | {"html", "body"}
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?:nav(?:bar|igation)?|menu|breadcrumbs?|masthead|banner|footer|side-?bar|complementary|
    ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|alert|pop-?up|
    modal|newsletter|subscribe|sign-?up|log-?in|search|share|sharing|social|related|recommended|
    comments?|comment-?list|disqus|respond|replies|widget|pagination|pager|toolbar|contentinfo)(?![a-z])""",
    re.IGNORECASE | re.VERBOSE,
)
# Boilerplate names that a section of an article may carry for its topic, such as related-work.
TOPIC_NAMES = {"related", "recommended", "search", "social", "share", "sharing", "menu", "promotion", "alert"}
# Names that say what a page has or lacks, such as has-sidebar, not what the element is.
STATE_NAMES = re.compile(r"(?<![a-z])(?:has|no|with|without|show|hide)[-_]+\S*", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?<![a-z])(?:site-?|page-?|top-?)?header(?![a-z])", re.IGNORECASE)

# Weights of the classifier: the larger a block's score, the more it looks like content.
IN_ARTICLE, BESIDE_TEXT, IN_BOILERPLATE = 3.0, 1.5, -8.0
START, LONG_TEXT, SENTENCE, HEADING, LINKED, LINKED_IN_ARTICLE = -1.5, 3.0, 1.0, 1.0, -4.0, -2.0
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that divide a page into parts.
PARTS = {"html", "body", "div", "section", "center", "form", "table", "tbody", "tr", "td"}
# Smoothness between neighbouring blocks, and more of it between children of one element.
NEXT_BLOCK, SAME_PARENT = 0.3, 0.6


@dataclass
class Element:
    """A block-level element."""

    parent: int
    name: str = ""
    attributes: str = ""
    aside: bool = False  # in an element that never holds the main text
    holds_article: bool = False  # around the page's first <main> or <article>
    size: int = 0  # characters inside, without links and what stands aside
    teasers: int = 0  # blocks inside that are little but a link


@dataclass
class Block:
    """Text between two block-level tags with what surrounds it."""

    parent: int
    inside: int
    opened: int  # elements opened before the block
    place: float = 0.0
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, with references decoded and
    white space runs as one blank.

    A silent element reaches to its own end tag, whatever stands before that.
    Without one, a raw element takes the rest of the page and others hide nothing.
    The tags of <head> may be left out, and all it can hold is silent or empty:
    they are ignored. A comment or tag that never ends takes the rest of the page.
    """
    blocks, elements = [Block(0, 0, 0)], [Element(0)]
    # Numbers of the open elements, and how many of each name there are.
    stack, opened = [0], Counter()
    end = links = 0
    articles: set[str] = set()
    unended: set[str] = set()

    def add(text: str) -> None:
        blocks[-1].parts.append(text)
        if links:
            blocks[-1].linked += len(text)

    while tag := MARKUP.search(page, end):
        if tag.start() > end:
            add(page[end : tag.start()])
        name = (tag[3] or "").lower()
        if not name:
            close = "-->" if tag[1] else ">"
            found = page.find(close, tag.end())
            end = found + len(close) if found >= 0 else len(page)
            continue
        rest = REST_OF_TAG.match(page, tag.end())
        end = rest.end() if rest else len(page)
        if not rest or name == "head":
            continue
        ends, attributes = bool(tag[2]), rest[1]
        if name in SILENT:
            if ends or attributes.endswith("/") or name in unended:
                continue
            if close := END_TAGS[name].search(page, end):
                end = close.end()
            elif name in RAW:
                end = len(page)
            else:
                unended.add(name)
        elif name == "a":
            links = 0 if ends else 1
        elif name == "br":
            add(" ")
        elif name not in INLINE:
            if ends:
                while opened[name]:
                    last = elements[stack.pop()].name
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                last = elements[stack[-1]].name
                if last == "p" or name in SELF_CLOSING and last == name:
                    stack.pop()
                    opened[last] -= 1
                aside = elements[stack[-1]].aside or name in BOILERPLATE_TAGS
                aside = aside or name not in PAGE_TAGS and bool(HIDDEN.search(attributes))
                if name in ARTICLE_TAGS - articles and not aside and (name == "main" or not BOILERPLATE_NAMES.search(_names(attributes))):
                    articles.add(name)
                    for number in stack:
                        elements[number].holds_article = True
                elements.append(Element(stack[-1], name, attributes, aside))
                stack.append(len(elements) - 1)
                opened[name] += 1
            blocks.append(Block(stack[-2] if len(stack) > 1 else 0, stack[-1], len(elements)))
    add(page[end:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [block for block in blocks if block.text]
    _place(blocks, elements)
    return blocks


def _place(blocks: list[Block], elements: list[Element]) -> None:
    """Give each block the weight of its surroundings.

    A form or an element named like boilerplate may be wrapped around the whole
    page. It then counts as any other: when it holds the page's first <main> or
    <article>, or when it holds most of the text and no content comes before it.
    The latter can't excuse a name that is boilerplate as a whole word.

    Without <main> or <article>, what stands beside the paragraphs of the part
    with the most text, such as its heading and lists, is likely to belong to them.
    """
    for block in blocks:
        inside = elements[block.inside]
        block.heading = inside.name in HEADINGS
        inside.teasers += 5 * block.linked > 4 * len(block.text)
        if not inside.aside:
            inside.size += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
        elements[element.parent].teasers += element.teasers
    main = None if any(element.holds_article for element in elements) else _main_part(elements)
    weights, done, started = [0.0], 0, False
    for number, element in enumerate(elements[1:] + [Element(0)], 1):
        while done < len(blocks) and blocks[done].opened <= number:
            inside = blocks[done].inside
            bare = inside == main and elements[inside].name in PARTS - PAGE_TAGS
            blocks[done].place = weights[inside] or BESIDE_TEXT * bare
            started = started or content_score(blocks[done]) > 0
            done += 1
        most = not started and 2 * element.size > elements[0].size
        weight = _surroundings(element, weights[element.parent], most)
        beside = element.parent == main and element.name not in PARTS
        weights.append(weight or BESIDE_TEXT * beside)


def _main_part(elements: list[Element]) -> int:
    """The innermost part of the page that holds most of the text around it, boilerplate left out."""
    sizes = [element.size for element in elements]
    for element in elements[1:]:
        sizes[element.parent] -= element.size
    for number in range(len(elements) - 1, 0, -1):
        element = elements[number]
        if element.attributes and element.name not in PAGE_TAGS and BOILERPLATE_NAMES.search(_names(element.attributes)):
            sizes[number] = 0
        sizes[element.parent] += sizes[number]
    heavy: dict[int, int] = {}
    for number, element in enumerate(elements[1:], 1):
        if element.name in PARTS and 2 * sizes[number] > sizes[element.parent]:
            heavy[element.parent] = number
    part = 0
    while part in heavy:
        part = heavy[part]
    return part


def _names(attributes: str) -> str:
    """The class, id, role and label of an element, without names of what it has or lacks."""
    return STATE_NAMES.sub("", " ".join(a or b or c for a, b, c in ATTRIBUTES.findall(attributes)))


def _surroundings(element: Element, outside: float, most: bool) -> float:
    """Weight of standing inside this element; boilerplate stays so however deep."""
    if outside < 0 or element.aside:
        return IN_BOILERPLATE
    if element.name in ARTICLE_TAGS:
        return IN_ARTICLE
    if element.holds_article or element.name in PAGE_TAGS:
        return outside
    if element.name == "form" and not most or element.name == "header" and not outside:
        return IN_BOILERPLATE
    names = _names(element.attributes) if element.attributes else ""
    if outside > 0 and element.size >= 80 and not element.teasers:  # a section with a text of its own
        found = {name.lower() for name in BOILERPLATE_NAMES.findall(names)}
        if found <= TOPIC_NAMES and not any(map(BOILERPLATE_NAMES.fullmatch, names.split())):
            return outside
    if BOILERPLATE_NAMES.search(names) and not (most and not any(map(BOILERPLATE_NAMES.fullmatch, names.split()))):
        return IN_BOILERPLATE
    return IN_BOILERPLATE if not outside and not most and HEADER_NAMES.search(names) else outside


def content_score(block: Block) -> float:
    """Log odds that the block is content."""
    size = len(block.text)
    return (
        START
        + block.place
        + LONG_TEXT * min(size / 120, 1.0)
        + SENTENCE * (block.text[-1] in ".!?…\"”»")
        + HEADING * block.heading
        + (LINKED_IN_ARTICLE if block.place >= IN_ARTICLE else LINKED) * min(block.linked / size, 1.0)
    )


def minimum_cut(excess: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source side of a minimum cut.

    ``excess`` is each node's capacity from the source less that to the sink;
    ``edges`` are (node, node, capacity), usable both ways. Flow is sent along
    shortest paths, level by level, until no path from source to sink is left.
    """
    excess = list(excess)
    capacity: list[dict[int, float]] = [{} for _ in excess]
    for a, b, weight in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + weight
        capacity[b][a] = capacity[b].get(a, 0.0) + weight
    while True:
        level = {node: 0 for node, rest in enumerate(excess) if rest > 1e-9}
        queue, reached = deque(level), False
        while queue:
            node = queue.popleft()
            reached = reached or excess[node] < -1e-9
            for other, left in capacity[node].items():
                if left > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not reached:
            return [node in level for node in range(len(excess))]
        ahead = {node: iter(list(capacity[node])) for node in level}
        for source in [node for node, depth in level.items() if depth == 0]:
            path = [source]
            while path and excess[source] > 1e-9:
                node = path[-1]
                if excess[node] < -1e-9:
                    hops = list(zip(path, path[1:]))
                    flow = min(excess[source], -excess[node], *(capacity[a][b] for a, b in hops))
                    for a, b in hops:
                        capacity[a][b] -= flow
                        capacity[b][a] += flow
                    excess[source] -= flow
                    excess[node] += flow
                    full = next((i for i, (a, b) in enumerate(hops) if capacity[a][b] <= 1e-9), len(hops))
                    del path[full + 1 :]
                    continue
                for other in ahead[node]:
                    if level.get(other) == level[node] + 1 and capacity[node][other] > 1e-9:
                        path.append(other)
                        break
                else:
                    path.pop()


def label_blocks(blocks: list[Block]) -> list[bool]:
    """True for each content block."""
    edges, siblings = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if block.parent in siblings:
            edges.append((siblings[block.parent], i, SAME_PARENT))
        siblings[block.parent] = i
    # A label's cost is the classifier's log loss; the two differ by exactly the log odds.
    excess = []
    for block in blocks:
        score = content_score(block)
        as_content, as_boilerplate = math.log1p(math.exp(-score)), math.log1p(math.exp(score))
        excess.append(as_boilerplate - as_content)
    return minimum_cut(excess, edges)


def main_text(page: str | None) -> str:
    """Content blocks in page order, joined by one blank; empty if there are none."""
    blocks = text_blocks(page or "")
    return " ".join(block.text for block, content in zip(blocks, label_blocks(blocks)) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; null and empty pages have an
    empty text. Other columns pass through; a column named ``text`` is replaced."""
    kept = pages.select(*[c for c in pages.columns if c != "text"])
    html_at = kept.columns.index("html")
    schema = kept.withColumn("text", F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(main_text, batch.column(html_at).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
