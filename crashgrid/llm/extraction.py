"""Main text of web pages by a graphical model over the page's tree of blocks.

Every block element of a page is a node that is either content or not. A node's features give
it a potential for each state, and each parent-child pair has a potential for agreeing or not.
Messages summed upward from the leaves and then downward from the root give every node's
marginal probability of being content; the text of likely nodes is the page's main text.

The model is trained by gradient ascent on labelled pages. A page whose markup names its
article labels itself: blocks inside ``<article>`` or ``<main>`` are content, save those that
menus, asides, forms or comments hold. In a third of these pages the naming tag is hidden, and in
another third every tag and class name, so that the model also learns how length, links, sentences
and position tell an article from a menu or a footer. Pages of plain ``<div>`` blocks rest on these.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.words import slices

UNSEEN = {"script", "style", "template", "noscript", "title", "head", "iframe", "object", "svg", "select", "textarea", "button"}
#: What can stand in a head; anything else ends it, with or without an end tag.
HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PARAGRAPH_ENDS = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
BLOCKS = PARAGRAPH_ENDS | {"html", "body", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "center", "summary", "dialog", "legend"} - {"hr"}
#: Elements that end an open element of the same group, up to the nearest of the holders.
REPEATS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: What an element's tag, class, id or role says about it, as weights that training starts from.
CUES = {
    "article": (2.0, r"article|main|entry|post|story|content|body-?text"),
    "menu": (-5.0, r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toc|tabs?"),
    "header": (-5.0, r"header|masthead|banner|topbar|branding|logo"),
    "footer": (-5.0, r"footer|copyright|colophon|legal"),
    "side": (-5.0, r"aside|sidebar|side|widgets?|related|recommended|complementary|trending"),
    "notice": (-5.0, r"notice|cookies?|consent|gdpr|alert|modal|popup|overlay|dialog|disclaimer|paywall|newsletter|subscribe|signup"),
    "advert": (-5.0, r"ads?|advert|advertisement|advertising|sponsor|sponsored|promo|promotion|promoted"),
    "form": (-5.0, r"form|search|login|fieldset"),
    "comment": (-6.0, r"comments?|replies|reply|respond|disqus|discussion"),
    "share": (-5.0, r"share|sharing|social|follow"),
}
_CUE_PATTERNS = [re.compile(rf"(?:{words})\Z") for _, words in CUES.values()]
#: What a block looks like. The first four are known by tag names; "before" and "after" are texts
#: outside the stretch from the page's first long text to its last.
SHAPES = ("paragraph", "heading", "list", "body", "bias", "links", "short", "long", "sentences", "before", "after", "root")
NAMED = len(CUES) + 4
PRIOR = np.array([weight for weight, _ in CUES.values()] + [1.0, 0.5, -0.5, 0.0, 0.0, -2.0, 0.0, 0.5, 0.5, -0.5, -1.0, 0.0])
LONG = 120


@dataclass
class Node:
    """A block element: its tag, cues, parent's number, and its own text in page order."""

    tag: str
    parent: int
    cues: tuple[int, ...] = ()
    size: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page:
    """Blocks of a page in the order of their start tags, and its lines of text with their block."""

    nodes: list[Node] = field(default_factory=list)
    lines: list[tuple[int, str]] = field(default_factory=list)


class _Elements:
    """Open elements, from the outermost to the innermost, with the depths of each tag."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.depths: dict[str, list[int]] = defaultdict(list)

    def push(self, tag: str) -> None:
        self.depths[tag].append(len(self.tags))
        self.tags.append(tag)

    def pop(self) -> str:
        tag = self.tags.pop()
        self.depths[tag].pop()
        return tag

    def last(self, tags: set[str], holders: set[str] = frozenset()) -> int | None:
        """Depth of the innermost open element of ``tags``, unless an open holder stands within it."""
        depth, held = (max((self.depths[t][-1] for t in names if self.depths.get(t)), default=-1) for names in (tags, holders - tags))
        return depth if depth > held else None


class _Reader(HTMLParser):
    """Build a Page; close what browsers close by themselves."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Node("html", -1)])
        self.open, self.blocks = _Elements(), [0]  # open elements and the block that each belongs to
        self.hidden = _Elements()
        self.text: list[str] = []
        self.links = 0

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            block = self.blocks[-1]
            self.page.lines.append((block, line))
            self.page.nodes[block].size += len(line)
            self.page.nodes[block].stops += line.count(". ") + line.endswith((".", "!", "?"))

    def close_to(self, depth: int) -> None:
        while len(self.open.tags) > depth:
            if self.open.tags[-1] in BLOCKS:
                self.end_line()
            self.links -= self.open.pop() == "a"
            self.blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden.tags == ["head"] and tag not in HEAD_PARTS:
            self.hidden.pop()
        if tag in UNSEEN or self.hidden.tags:
            if tag not in VOID:
                self.hidden.push(tag)
            return
        if tag == "html":
            return
        if tag in PARAGRAPH_ENDS and (depth := self.open.last({"p"}, {"table", "td", "th", "button"})) is not None:
            self.close_to(depth)
        if tag in REPEATS:
            while (depth := self.open.last(*REPEATS[tag])) is not None:
                self.close_to(depth)
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            else:
                self.text.append(" ")
            return
        block = self.blocks[-1]
        if tag in BLOCKS:
            self.end_line()
            words = {tag} | {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
            cues = tuple(k for k, pattern in enumerate(_CUE_PATTERNS) if any(map(pattern.match, words)))
            self.page.nodes.append(Node(tag, block, cues))
            block = len(self.page.nodes) - 1
        self.links += tag == "a"
        self.open.push(tag)
        self.blocks.append(block)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden.tags:
            depth = self.hidden.last({tag})
            while depth is not None and len(self.hidden.tags) > depth:
                self.hidden.pop()
            return
        if tag not in ("html", "body"):
            depth = self.open.last({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            if depth is not None:
                self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.hidden.tags == ["head"] and data.strip():
            self.hidden.pop()
        if not self.hidden.tags:
            self.text.append(data)
            if self.links:
                self.page.nodes[self.blocks[-1]].linked += len(data.strip())


def read_page(html: str | None) -> Page:
    """Tree of blocks of a page; a null or empty page has a root without text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    return reader.page


def _features(pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all blocks of all pages, and each block's parent (-1: none)."""
    total = sum(len(p.nodes) for p in pages)
    x, parent = np.zeros((total, len(PRIOR))), np.full(total, -1)
    base = 0
    for page in pages:
        long = [k for k, node in enumerate(page.nodes) if node.size > LONG and 2 * node.linked < node.size] or [0, len(page.nodes)]
        for k, node in enumerate(page.nodes):
            row, tag = x[base + k], node.tag
            row[list(node.cues)] = 1
            row[len(CUES) :] = (
                tag == "p", tag[0] == "h" and tag[1:].isdigit(), tag in ("li", "ul", "ol", "dl", "dd", "dt"), tag == "body",
                1, min(1.0, node.linked / max(node.size, 1)), 0 < node.size < 25, node.size > LONG, node.stops > 1,
                node.size > 0 and k < long[0], node.size > 0 and k > long[-1], node.parent < 0,
            )
            if node.parent >= 0:
                parent[base + k] = base + node.parent
        base += len(page.nodes)
    return x, parent


def tree_levels(parent: np.ndarray) -> list[np.ndarray]:
    """Nodes by their depth in a forest where parents come before their children."""
    depth = [0] * len(parent)
    for k, above in enumerate(parent.tolist()):
        if above >= 0:
            depth[k] = depth[above] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.cumsum(np.bincount(depth))[:-1]) if depth else []


def marginals(score: np.ndarray, parent: np.ndarray, levels: list[np.ndarray], pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over a forest: P(content) of each node, and P(parent's, own state) of each edge.

    ``score`` is the log potential of content against other; ``pair[p, c]`` the log potential
    of a parent in state p with a child in state c. All nodes of one depth pass at once.
    """
    own = np.stack([np.zeros_like(score), score], 1)
    up = np.zeros_like(own)  # message of each node to its parent
    below = own.copy()  # own potential and the children's messages
    for level in levels[:0:-1]:
        up[level] = np.logaddexp(pair[:, 0] + below[level, :1], pair[:, 1] + below[level, 1:])
        np.add.at(below, parent[level], up[level])
    down = np.zeros_like(own)  # message of the parent to each node
    edges = np.zeros((len(score), 2, 2))
    for level in levels[1:]:
        rest = below[parent[level]] + down[parent[level]] - up[level]
        down[level] = np.logaddexp(rest[:, :1] + pair[0], rest[:, 1:] + pair[1])
        joint = rest[:, :, None] + pair + below[level][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        edges[level] = joint / joint.sum((1, 2), keepdims=True)
    belief = below + down
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), edges


@dataclass(frozen=True)
class ContentModel:
    """Weights of block features and potentials of parent-child pairs."""

    weights: np.ndarray
    pair: np.ndarray

    def main_texts(self, pages: list[Page]) -> list[str]:
        """Lines of likely blocks of each page, joined by line feeds."""
        x, parent = _features(pages)
        content, _ = marginals(x @ self.weights, parent, tree_levels(parent), self.pair)
        out, base = [], 0
        for page in pages:
            out.append("\n".join(line for node, line in page.lines if content[base + node] > 0.5))
            base += len(page.nodes)
        return out


def own_labels(page: Page) -> np.ndarray | None:
    """Which blocks are content, by the page's own ``<article>`` or ``<main>``; None if it has neither."""
    unwanted = [k for k, (weight, _) in enumerate(CUES.values()) if weight < 0]
    state: list[int] = []  # 0 outside, 1 content, 2 within something unwanted
    for node in page.nodes:
        above = state[node.parent] if node.parent >= 0 else 0
        if above == 2 or set(node.cues) & set(unwanted):
            state.append(2)
        else:
            state.append(1 if above == 1 or node.tag in ("article", "main") else 0)
    return np.array(state) == 1 if 1 in state else None


def hide_names(page: Page, x: np.ndarray, how: int) -> np.ndarray:
    """A page's features without what names its parts: 0 hides nothing, 1 the article's own tag, 2 all names."""
    x = x.copy()
    if how == 1:
        x[[node.tag in ("article", "main") for node in page.nodes], : len(CUES)] = 0
    elif how == 2:
        x[:, :NAMED] = 0
    return x


def train_content_model(x: np.ndarray, parent: np.ndarray, truth: np.ndarray, steps: int = 150, penalty: float = 1.0) -> ContentModel:
    """Maximise the likelihood of the blocks' labels; weights are drawn towards what the cues' names say."""
    pair = np.array([[1.0, -1.0], [-1.0, 1.0]])
    if not len(x):
        return ContentModel(PRIOR.copy(), pair)
    levels, has, seen = tree_levels(parent), parent >= 0, np.zeros((2, 2))
    np.add.at(seen, (truth[parent[has]].astype(int), truth[has].astype(int)), 1)
    value = np.concatenate([PRIOR, pair.ravel()])
    start, first, second = value.copy(), np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        content, edges = marginals(x @ value[: len(PRIOR)], parent, levels, value[len(PRIOR) :].reshape(2, 2))
        up = np.concatenate([x.T @ (truth - content), (seen - edges.sum(0)).ravel()]) - penalty * (value - start)
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up * up
        value = value + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ContentModel(value[: len(PRIOR)], value[len(PRIOR) :].reshape(2, 2))


def labelled_blocks(html: str | None, how: int, most_blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Features, parents and labels of a page that names its article, unless it has more than ``most_blocks`` blocks."""
    page = read_page(html)
    truth = own_labels(page) if len(page.nodes) <= most_blocks else None
    if truth is None:
        return None
    x, parent = _features([page])
    return hide_names(page, x, how), parent, truth


def learn_content_model(pages: DataFrame, html_col: str = "html", most_pages: int = 400, most_blocks: int = 2000) -> ContentModel:
    """Train on at most ``most_pages`` pages that name their own article, each of at most ``most_blocks`` blocks.

    The pages are those with the smallest hashes of their content, so the choice follows from
    the table alone. Only their blocks' numbers reach Spark's driver. Without such pages the cues'
    starting weights are the model.
    """
    named = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(html_col).alias("hash"), F.col(html_col).alias("html"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, html in zip(batch.column("hash").to_pylist(), batch.column("html").to_pylist(), strict=True):
                if (found := labelled_blocks(html, key % 3, most_blocks)) is not None:
                    x, parent, truth = found
                    yield pa.RecordBatch.from_pydict({"hash": [key], "x": [x.astype(np.float32).tobytes()], "parent": [parent.astype(np.int32).tobytes()], "truth": [truth.tobytes()]})

    rows = named.orderBy("hash").limit(most_pages).mapInArrow(label, "hash long, x binary, parent binary, truth binary").collect()
    xs, parents, truths, base = [np.empty((0, len(PRIOR)))], [np.empty(0, np.int64)], [np.empty(0, bool)], 0
    for row in sorted(rows, key=lambda r: r.hash):
        parent = np.frombuffer(row.parent, np.int32).astype(np.int64)
        xs.append(np.frombuffer(row.x, np.float32).reshape(len(parent), -1).astype(float))
        parents.append(np.where(parent >= 0, parent + base, -1))
        truths.append(np.frombuffer(row.truth, bool))
        base += len(parent)
    return train_content_model(np.concatenate(xs), np.concatenate(parents), np.concatenate(truths))


def extract_main_text(pages: DataFrame, model: ContentModel, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with each page's main text, empty if it has none or its html is null.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds. The html column is dropped; a column named ``text_col`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*kept, F.col(html_col).alias(text_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            texts = shared.value.main_texts([read_page(html) for html in batch.column(at).to_pylist()])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return source.mapInArrow(extract, source.schema)
