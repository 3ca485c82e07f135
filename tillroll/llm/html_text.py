"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks, each with the elements around it.  A
small linear model gives every block a cost for being called content and one
for being called boilerplate; neighbours on the page and near siblings in its
element tree pay for being labelled differently.  The cheapest labelling of
all blocks together is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.export import read_table

# Elements whose content is never shown as text.  A page's head has no text but in these.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "textarea"}
# Elements whose content has no tags in it: everything up to their own closing tag is text.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}
# Elements that hold what surrounds an article.
SURROUNDINGS = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "menu", "nav", "ol", "option", "p", "pre", "section", "select", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that an opening tag of the same kind closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id and role that mark boilerplate, and those that mark an article.
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|search|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I,
)
# Words that add nothing to a boilerplate name: "comment-list" says as much as "comments", "related-work" does not.
PLAIN_NAME = re.compile(
    r"(?:area|articles?|block|body|bottom|box|buttons?|container|content|form|global|inner|items?|left|links?|list|main|outer|"
    r"page|panel|posts?|primary|right|secondary|section|signup|site|slot|stories|thread|top|unit|wrap|wrapper|\d+)", re.I,
)
# What a layout has or lacks, as in "no-sidebar", is not what the element is.
LAYOUT_NAME = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|with|without)[_-]\S+", re.I)
ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")
_NAME_GAP = re.compile(r"[_-]+")

# What being boilerplate costs a block: more than an article can earn, just as much, or less.
SURE, LIKELY, DOUBTFUL = 12.0, 7.0, 3.0
# Blocks of at least this many words are prose rather than labels.
PROSE_WORDS = 10
# What labelling two blocks differently costs: neighbours, siblings, and siblings with one in between.
NEIGHBOURS, SIBLINGS, NEAR_SIBLINGS = 0.3, 0.7, 0.5
LEAST_FLOW = 1e-9  # less than this is a rounding error


@dataclass
class Element:
    tag: str
    parent: Element | None = None
    boilerplate: float = 0.0  # cost of its own tag and of those around it
    named: float = 0.0  # cost of its own names
    doubtful: bool = False  # whether its names may mean something else
    article: bool = False


@dataclass
class Block:
    parent: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _opened(tag: str, attrs: str, parent: Element) -> Element:
    names = " ".join("".join(m) for m in _NAMES.findall(attrs)) if "=" in attrs else ""
    names = LAYOUT_NAME.sub("", names)
    in_article = parent.article or tag in ("article", "main")
    marks = [] if tag in ("html", "body", "article", "main") or tag in HEADINGS else [
        name for name in names.split() if BOILERPLATE_NAME.search(name)
    ]
    doubtful = not any(
        all(BOILERPLATE_NAME.fullmatch(word) or PLAIN_NAME.fullmatch(word) for word in _NAME_GAP.split(name) if word)
        for name in marks
    )
    site_header = tag == "header" and not in_article
    return Element(
        tag, parent, SURE if site_header or tag in SURROUNDINGS else 0.0,
        (0.0 if not marks else SURE if not parent.article else DOUBTFUL if doubtful else LIKELY), doubtful,
        in_article or bool(names and not marks and ARTICLE_NAME.search(names)),
    )


def _open_page_forms(elements: list[Element], blocks: list[Block]) -> None:
    """Let a form count as part of the page's layout when it holds most of the page's prose.

    Some sites wrap every page in one form.
    """
    if not any(element.tag == "form" for element in elements):
        return
    prose: dict[int, int] = {}
    total = 0
    for block in blocks:
        if block.text.count(" ") + 1 >= PROSE_WORDS:
            size = max(len(block.text) - block.linked, 0)
            total += size
            prose[id(block.parent)] = prose.get(id(block.parent), 0) + size
    for element in reversed(elements):  # inner elements come before those around them
        size = prose.get(id(element), 0)
        prose[id(element.parent)] = prose.get(id(element.parent), 0) + size
        if element.tag == "form" and 2 * size > total:
            element.boilerplate = 0.0


def _weigh_names(elements: list[Element], blocks: list[Block]) -> None:
    """Settle what names cost, and hand the highest cost down to the elements inside.

    A doubtful name does not count on an element that holds an article.  Other
    names, such as those of comments, do not count around the main element, nor
    around the longest article when every article has such a name around it.
    """
    def around(element: Element) -> Iterator[Element]:
        while element.parent is not None:
            element = element.parent
            yield element

    articles: dict[int, Element] = {}
    for element in elements:
        if element.tag in ("article", "main"):
            articles[id(element)] = element
            for outer in around(element):
                if outer.doubtful or element.tag == "main":
                    outer.named = 0.0
    if articles and all(any(outer.named for outer in around(article)) for article in articles.values()):
        lengths = dict.fromkeys(articles, 0)
        for block in blocks:
            for outer in (block.parent, *around(block.parent)):
                if id(outer) in lengths:
                    lengths[id(outer)] += len(block.text) - block.linked
        for outer in around(articles[max(lengths, key=lengths.get)]):
            outer.named = 0.0
    for element in elements:
        element.boilerplate = max(element.boilerplate, element.named, element.parent.boilerplate)


def tokens_of(html: str) -> Iterator[re.Match[str]]:
    """Tags, comments and declarations of a page in order, without looking for any inside raw text.

    A tag that is still open at the end of the page ends there.
    """
    at, unclosed = 0, set()
    html += ">"
    while token := _TOKEN.search(html, at):
        yield token
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in RAW and tag not in unclosed and not token["close"] and not token["attrs"].endswith("/"):
            end = RAW[tag].search(html, at)
            if end:
                at = end.start()
            else:
                unclosed.add(tag)


def blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in order, with white space collapsed and references decoded."""
    here, block, blocks = Element(""), None, []
    elements: list[Element] = []
    at = 0
    hidden = ""

    def add(text: str) -> None:
        nonlocal block
        if not text:
            return
        if block is None:
            block = Block(here)
            blocks.append(block)
        block.pieces.append(text)
        if link:
            block.linked += len(text)

    link = 0
    for token in tokens_of(html):
        if not hidden:
            add(html[at: token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if hidden:
            if token["close"] and tag == hidden:
                hidden = ""
            continue
        if token["close"]:
            if tag == "a":
                link = max(link - 1, 0)
            if tag in BLOCKS:
                block = None
                up = here
                while up.parent is not None and up.tag != tag:
                    up = up.parent
                if up.parent is not None:
                    here = up.parent
        elif tag in HIDDEN:
            if not token["attrs"].endswith("/"):
                hidden = tag
        elif tag == "br":
            add(" ")
        elif tag == "a":
            link += 1
        elif tag in BLOCKS:
            block = None
            if tag in SELF_CLOSING and here.tag == tag:
                here = here.parent
            if tag not in VOID:
                here = _opened(tag, token["attrs"], here)
                elements.append(here)
    if not hidden:
        add(html[at:])
    for block in blocks:
        block.text = _SPACE.sub(" ", unescape("".join(block.pieces))).strip()
    _open_page_forms(elements, blocks)
    _weigh_names(elements, blocks)
    return [block for block in blocks if block.text]


def content_score(block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    words = block.text.count(" ") + 1
    score = 0.2 + min(words, 40) / 20 - 3.0 * min(block.linked / len(block.text), 1)
    if block.parent.article:
        score += 4
    score -= block.parent.boilerplate
    if block.parent.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        score += 1
    return score


def minimum_cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which blocks stay on the content side of the cheapest cut.

    A block's score is its capacity from the content terminal, or if negative
    to the boilerplate terminal; ``ties`` are capacities between blocks.
    """
    source, sink = len(scores), len(scores) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(scores) + 2)]
    for i, score in enumerate(scores):
        a, b = (source, i) if score > 0 else (i, sink)
        room[a][b] = abs(score)
        room[b].setdefault(a, 0.0)
    for (a, b), cost in ties.items():
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    while True:
        # Each round sends all the flow that shortest paths can carry.
        depth = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > LEAST_FLOW and b not in depth:
                    depth[b] = depth[a] + 1
                    queue.append(b)
        if sink not in depth:
            return [i in depth for i in range(len(scores))]
        untried = [list(links) for links in room]
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(pairwise(path))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(i for i, (x, y) in enumerate(steps) if room[x][y] <= LEAST_FLOW)
                del path[full + 1:]
            elif not untried[a]:
                path.pop()
                if path:
                    untried[path[-1]].pop()
            elif room[a][untried[a][-1]] > LEAST_FLOW and depth.get(untried[a][-1]) == depth[a] + 1:
                path.append(untried[a][-1])
            else:
                untried[a].pop()


def ties_between(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """What it costs to label two blocks differently, for neighbours and near siblings."""
    ties: dict[tuple[int, int], float] = {}
    siblings: dict[int, list[int]] = {}

    def tie(a: int, b: int, cost: float) -> None:
        if blocks[a].parent.boilerplate == blocks[b].parent.boilerplate:
            ties[a, b] = ties.get((a, b), 0.0) + cost

    for i, block in enumerate(blocks):
        if i:
            tie(i - 1, i, NEIGHBOURS)
        before = siblings.setdefault(id(block.parent.parent), [])
        for j, cost in zip(reversed(before[-2:]), (SIBLINGS, NEAR_SIBLINGS)):
            tie(j, i, cost)
        before.append(i)
    return ties


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks in page order, joined by single spaces."""
    blocks = blocks_of(html or "")
    scores = [content_score(block) for block in blocks]
    if all(score > 0 for score in scores):
        return " ".join(block.text for block in blocks)
    return " ".join(block.text for block, kept in zip(blocks, minimum_cut(scores, ties_between(blocks))) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    A NULL or empty page, and one without an article, has an empty text.
    Repeated rows are returned as often as they occur; columns other than
    ``page_id``, ``url`` and ``html`` are not read.
    """

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kind}, url string, text string, n_chars bigint"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
