"""Main text of web pages: a minimum cut separates content blocks from boilerplate."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>"']*+(?:"[^"]*"[^>"']*+|'[^']*'[^>"']*+)*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)
SPACES = re.compile(r"\s+")
#: Elements whose content is skipped up to their end tag, whatever stands in it.
SKIPPED = frozenset("script style noscript template title textarea select iframe object svg canvas math audio video".split())
#: Elements that begin and end blocks of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Skipped elements that can be closed by their own tag.
SELF_CLOSING = frozenset(("svg", "math"))
#: Elements whose class, id and role say something about the page and not about their own text.
WHOLE = frozenset(("html", "body", "main", "article"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an open one of the same kind ends before.
RESTARTING = frozenset("p li dt dd tr td th option".split())
#: What labelling a block as content costs when an element or a word of its class, id or role surrounds it.
ELEMENT_COST = {"nav": 8.0, "footer": 8.0, "aside": 8.0, "form": 12.0, "menu": 8.0, "dialog": 8.0, "header": 3.0, "button": 8.0, "head": 12.0}
NAME_COST = {
    8.0: "ad ads advert advertisement advertising sponsor sponsored promo promotion banner sidebar menu navbar navigation nav breadcrumb breadcrumbs pagination pager footer "
    "comment comments disqus replies reply respond notice cookie cookies consent gdpr newsletter subscribe subscription signup login popup modal overlay alert "
    "share sharing social related recommended widget toolbar complementary contentinfo search copyright disclaimer",
    3.0: "header masthead meta tags byline",
}
NAME_COST = {name: cost for cost, names in NAME_COST.items() for name in names.split()}
#: What labelling a block as boilerplate costs inside such elements, and how much smoothing neighbours and containers add.
ARTICLE_GAIN, NEIGHBOUR, SIBLING, CONTAINER = 4.0, 0.3, 0.5, 0.2


@dataclass
class Element:
    """An open element: the costs that its kind and its names set, and in the end the highest of all around its text."""

    tag: str
    above: Element | None = None
    cost: float = 0.0
    named: float = 0.0
    gain: float = 0.0
    #: The highest cost of names around the element, the nearest article or main element, and the text in it outside links.
    around: float = 0.0
    article: Element | None = None
    size: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, with the costs of both labels."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    element: Element | None = None


def read_blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in order; unclosed and misplaced tags are tolerated."""
    stack = [Element("")]
    elements = stack.copy()
    blocks, block, at, links = [], Block(), 0, 0

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            block.element = block.element or stack[-1]
            if links:
                block.linked += len(text)

    while match := TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in BLOCKS and block.parts:
            blocks.append(block)
            block = Block()
        elif tag == "br":
            add(" ")
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                del stack[depth:]
        elif tag in SKIPPED and not (tag in SELF_CLOSING and rest.endswith("/")):
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in EMPTY and not rest.endswith("/") and (tag in BLOCKS or tag in ELEMENT_COST or "=" in rest and tag != "a"):
            if tag in RESTARTING and stack[-1].tag == tag:
                stack.pop()
            above = stack[-1]
            element = Element(tag, above, ELEMENT_COST.get(tag, 0.0), 0.0, above.gain, max(above.around, above.named), above.article)
            if tag in ("article", "main"):
                element.gain, element.article = ARTICLE_GAIN, element
            if rest:
                for names in NAMES.findall(rest):
                    names = "".join(names).lower()
                    if tag not in WHOLE:
                        element.named = max([element.named, *(NAME_COST.get(n, 0.0) for n in re.split(r"[^a-z0-9]+", names))])
                    if "hidden" in names.split():
                        element.cost = 12.0
                if HIDDEN.search(rest) and HIDDEN.search(NAMES.sub("", rest)):
                    element.cost = 12.0
            stack.append(element)
            elements.append(element)
    add(html[at:])
    blocks.append(block)
    blocks = [b for b in blocks if b.element is not None]
    free_article(blocks)
    for element in elements[1:]:
        element.cost = max(element.cost, element.named, element.above.cost)
    return blocks


def free_article(blocks: list[Block]) -> None:
    """Take the cost of names from the elements that contain the article, if names surround every one.

    The article is the article element with the most text or, without any, such a main element.
    """
    found = {}
    for block in blocks:
        if article := block.element.article:
            article.size += sum(map(len, block.parts)) - block.linked
            found[id(article)] = article
    articles = [e for e in found.values() if e.tag == "article"] or list(found.values())
    if articles and all(e.around for e in articles):
        element = max(articles, key=lambda e: e.size)
        while element := element.above:
            element.named = 0.0


def min_cut(content: list[float], boilerplate: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of a minimum cut.

    `content` and `boilerplate` are the costs of giving a node that label and `links`
    the costs of separating two nodes. Flow runs from nodes that prefer content to those
    that prefer boilerplate, along shortest paths with room, until there are none; what
    can then still be reached from the first is content.
    """
    give = [b - c for c, b in zip(content, boilerplate)]
    room: list[dict[int, float]] = [{} for _ in give]
    for a, b, cost in links:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    while True:
        came = {k: -1 for k, g in enumerate(give) if g > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    if give[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [k in came for k in range(len(give))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(give[path[-1]], -give[end], *(room[a][b] for b, a in zip(path, path[1:])))
        give[path[-1]] -= flow
        give[end] += flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def main_text(html: str | None) -> str:
    """The article of a page: its blocks with white space folded, joined by an empty line; empty if there is none."""
    blocks, texts = [], []
    for block in read_blocks(html or ""):
        if text := SPACES.sub(" ", unescape("".join(block.parts))).strip():
            blocks.append(block)
            texts.append(text)
    marked = any(b.element.gain for b in blocks)
    content, boilerplate, links, containers = [], [], [], {}
    for k, (block, text) in enumerate(zip(blocks, texts)):
        share = min(1.0, block.linked / len(text))
        cost = block.element.cost + 3.0 * (share > 0.6) + (3.0 if marked and not block.element.gain else 0.0)
        content.append(cost + (0.5 if len(text) < 25 and not block.element.gain else 0.0))
        boilerplate.append(0.4 + block.element.gain + min(2.0, len(text) / 100) * (1 - share))
        if k:
            near = blocks[k - 1].element is block.element or blocks[k - 1].element.tag == block.element.tag
            links.append((k - 1, k, SIBLING if near else NEIGHBOUR))
        containers.setdefault((block.element.cost, block.element.gain), []).append(k)
    for hub, members in enumerate(containers.values(), len(blocks)):
        content.append(0.0)
        boilerplate.append(0.0)
        links += [(hub, k, CONTAINER) for k in members]
    kept = min_cut(content, boilerplate, links)
    return "\n\n".join(text for text, keep in zip(texts, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and the main `text` of each page.

    Each block of text is labelled as content or boilerplate. The costs of the two labels
    come from the elements and names around it, its length and its share of links; blocks
    that are neighbours or stand in alike containers are pulled towards the same label,
    and the labelling of least total cost is found exactly. Character references are
    decoded. A null or empty page, or one without an article, gives an empty text; other
    columns are ignored. Rows stay in their partitions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array([main_text(h) for h in part["html"].to_pylist()], pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
