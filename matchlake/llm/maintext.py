"""Main text of web pages, by boosted trees over the nodes of the page.

A page is read into its tree of elements.  Gradient-boosted trees give every
element the probability that it belongs to the article, from the text and links
below it, its tag, the words in its class and id, its depth and its siblings.
Decoding goes from the root down.  The first element on a path that scores as
article opens it; below, everything is taken until an element scores as
something else, which closes its whole subtree.  So no element contradicts the
choice made above it.  Inline elements follow the block they stand in.

No page comes with labels.  The trees learn from pages whose own markup names
the article (``article`` or ``main``).  Each of them is also shown with that
markup replaced by the class names of common templates, and with the notices,
forms, sidebars and comments that other sites put around an article, so the
model doesn't depend on the tags it was taught by.  Where no page names its
article, paragraphs of the pages are put into the same templates.

Tags are read as browsers read them: a quote opens a value only after an equals
sign, and any other ``>`` ends the tag.  Reading takes time in proportion to the
page, also where tags are never closed.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.sampling import lowest_hashes

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style template noscript textarea title iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# An opening tag of the key's kind closes an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
# Elements that an implied end tag never reaches beyond.
BARRIERS = frozenset("ul ol dl table select div article section body".split())
# A comment or declaration, or the beginning of a tag.
TOKEN = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
# An attribute, up to the quote that opens its value if there is one.
NEXT_ATTRIBUTE = re.compile(r"""[\s/]*+(?:[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:(["'])|[^\s>]*+))?+)?+""")
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LABEL = re.compile(r"\bdata-article-label=([01])")

# Words in tags, classes and ids, by what they say about an element.
CLUES = {
    "article": "article main content post entry story body text blog hentry",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pager pagination",
    "frame": "header masthead banner footer copyright bottom top colophon",
    "side": "aside sidebar side widget related recommended popular trending promo rail",
    "advert": "ad ads advert advertisement sponsor sponsored promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe paywall",
    "form": "form search login signup register input button select share social",
    "comments": "comment comments reply replies respond discussion disqus reviews",
}
_CLUE_OF = {word: i for i, words in enumerate(CLUES.values()) for word in words.split()}


class Node:
    """An element: its tag, attribute words, parent, and its texts and children in page order."""

    __slots__ = ("tag", "clues", "parent", "items", "depth", "chars", "link_chars", "marks", "blocks", "label")

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        self.tag, self.parent, self.items = tag, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.link_chars = self.marks = self.blocks = 0
        # Set on training pages only: 1 opens the article, 0 something else.
        self.label = int(mark[1]) if attributes and (mark := LABEL.search(attributes)) else None
        words = [tag, *(w for groups in ATTRIBUTE.findall(attributes) for w in re.split(r"[^a-z]+", "".join(groups).lower()))]
        self.clues = {_CLUE_OF[w] for w in words if w in _CLUE_OF}


class _Open:
    """The open elements, outermost first, and where in that row the elements of each tag stand."""

    def __init__(self, root: Node):
        self.row, self.places = [root], defaultdict(list)

    def add(self, node: Node) -> None:
        self.places[node.tag].append(len(self.row))
        self.row.append(node)

    def close_from(self, place: int) -> None:
        while len(self.row) > place:
            self.places[self.row.pop().tag].pop()

    def end_tag(self, tag: str) -> None:
        """Close the innermost element of this tag and all in it; a stray end tag closes nothing."""
        if places := self.places[tag]:
            self.close_from(places[-1])

    def implied_end(self, tag: str) -> None:
        """Close what an opening tag ends: a new block ends an open paragraph, a new item the last one."""
        ends = CLOSES.get(tag, set()) | (set() if tag in INLINE else {"p", "h1", "h2", "h3", "h4", "h5", "h6"})
        if ends := [t for t in ends if self.places[t]]:
            barrier = max((self.places[t][-1] for t in BARRIERS if self.places[t]), default=0)
            within = [places[i] for t in ends if (i := bisect_right(places := self.places[t], barrier)) < len(places)]
            if within:
                self.close_from(min(within))


def _end_of_attributes(html: str, at: int, last_quote: dict[str, int]) -> int:
    """Where the ``>`` of a tag stands, or the end of a page that breaks off in the tag.

    A value whose quote is never closed ends with the next ``>``, so that the text after it isn't lost.
    """
    while True:
        match = NEXT_ATTRIBUTE.match(html, at)
        at = match.end()
        if not (quote := match[1]):
            if at == len(html) or html[at] == ">":
                return at
        elif at <= last_quote[quote]:
            at = html.index(quote, at) + 1
        else:
            end = html.find(">", at)
            return end if end >= 0 else len(html)


def parse(html: str | None) -> Node:
    """The tree of a page.  Unclosed and stray tags are tolerated; scripts, styles and comments are left out."""
    html = html or ""
    last_quote = {quote: html.rfind(quote) for quote in "\"'"}
    root = Node("html", "", None)
    opened = _Open(root)
    at = 0
    while match := TOKEN.search(html, at):
        if match.start() > at:
            opened.row[-1].items.append(unescape(html[at:match.start()]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        end = _end_of_attributes(html, at, last_quote)
        attributes, at = html[at:end], end + 1
        if tag in ("html", "body"):
            continue
        if match[1]:
            opened.end_tag(tag)
            continue
        closed = attributes.endswith("/")
        if tag in RAW:
            if not (closed and tag == "svg"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        opened.implied_end(tag)
        node = Node(tag, attributes, opened.row[-1])
        opened.row[-1].items.append(node)
        if tag not in VOID and not closed:
            opened.add(node)
    if at < len(html):
        opened.row[-1].items.append(unescape(html[at:]))
    return root


def elements(root: Node) -> list[Node]:
    """All elements in page order, with the sums over the text below each."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [x for x in reversed(node.items) if isinstance(x, Node)]
    for node in reversed(found):
        for x in node.items:
            if isinstance(x, Node):
                node.chars += x.chars
                node.link_chars += x.link_chars
                node.marks += x.marks
                node.blocks += x.blocks
            else:
                node.chars += len(x.strip())
                node.marks += x.count(".") + x.count(",")
        node.blocks += node.tag not in INLINE
        if node.tag == "a":
            node.link_chars = node.chars
    return found


def features(nodes: list[Node]) -> np.ndarray:
    """One row of numbers per element; parents come before their children."""
    total = max(1, nodes[0].chars)
    kinds = len(CLUES)
    above: dict[int, set[int]] = {}
    siblings: dict[int, Counter] = {}
    rows = []
    for node in nodes:
        parent = node.parent or node
        inherited = above.get(id(parent), set())
        above[id(node)] = node.clues | inherited
        if id(parent) not in siblings:
            siblings[id(parent)] = Counter(x.tag for x in parent.items if isinstance(x, Node))
        chars = max(1, node.chars)
        row = [chars, chars / total, node.link_chars / chars, node.marks / chars, chars / max(1, node.blocks), node.depth,
               chars / max(1, parent.chars), siblings[id(parent)][node.tag], node.tag == "p", node.tag[1:].isdigit()] + [0] * 2 * kinds
        for clue in node.clues:
            row[10 + clue] = 1
        for clue in inherited:
            row[10 + kinds + clue] = 1
        rows.append(row)
    return np.array(rows, np.float64)


@dataclass(frozen=True)
class ArticleModel:
    """Boosted trees as arrays: for each tree and node a feature, a threshold, the left and right node, and a value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def is_article(self, rows: np.ndarray) -> np.ndarray:
        """Whether the trees together call each row an article; a leaf points at itself."""
        tree = np.arange(len(self.value))[:, None]
        at = np.zeros((len(self.value), len(rows)), np.int64)
        for _ in range(self.depth):
            goes_left = rows[np.arange(len(rows)), self.feature[tree, at]] <= self.threshold[tree, at]
            at = np.where(goes_left, self.left[tree, at], self.right[tree, at])
        return self.value[tree, at].sum(0) > 0

    def extract(self, html: str | None) -> str:
        """The article's blocks, one per line."""
        root = parse(html)
        judged = [n for n in elements(root) if n.tag not in INLINE and n.tag not in VOID]
        chosen = {id(n) for n, yes in zip(judged, self.is_article(features(judged))) if yes}
        blocks: list[str] = []
        words: list[str] = []

        def end_block() -> None:
            if text := " ".join("".join(words).split()):
                blocks.append(text)
            words.clear()

        # (item, whether the article is open around it); None ends a block.
        waiting: list[tuple] = [(root, None)]
        while waiting:
            item, inside = waiting.pop()
            if item is None:
                end_block()
            elif isinstance(item, str):
                if inside:
                    words.append(item)
            elif item.tag in INLINE or item.tag == "br":
                words.append(" " * (item.tag == "br"))
                waiting += [(x, inside) for x in reversed(item.items)]
            elif inside is False:
                continue
            else:
                end_block()
                yes = id(item) in chosen
                inside = yes if inside else yes or None
                waiting.append((None, None))
                waiting += [(x, inside) for x in reversed(item.items)]
        end_block()
        return "\n".join(blocks)


ARTICLE = re.compile(r"<(article|main)\b[^>]*>(.*?)</\1\s*>", re.S | re.I)
_CONTAINERS = ("article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"', 'section class="entry"',
               'div class="article-text"', "div")
_AROUND = ('nav', 'div class="menu"', 'ul id="navigation"', 'div class="breadcrumbs"', "header", 'div class="site-header"', "footer",
           'div class="footer"', "aside", 'div class="sidebar"', 'div class="related"', 'div class="ad"', 'div class="sponsored"',
           'div class="cookie-notice"', 'div id="newsletter"', "form", 'div class="search"', 'div class="share"',
           'section class="comments"', 'div id="comments"', 'div class="comment"')


def training_pages(html: str, others: list[str], rng: random.Random) -> list[str]:
    """Labelled variants of a page that marks its article: as it is, and in two other templates.

    ``others`` are texts of further pages; they fill the blocks around the article,
    and the article itself if the page doesn't mark one.
    """
    if match := ARTICLE.search(html):
        inner = match[2]
        pages = [f"{html[:match.start()]}<{match[1]} data-article-label=1>{inner}</{match[1]}>{html[match.end():]}"]
    else:
        inner = f"<h1>{rng.choice(others)[:60]}</h1>" + "".join(f"<p>{rng.choice(others)}</p>" for _ in range(rng.randint(2, 10)))
        pages = []

    def around() -> str:
        kind = rng.choice(_AROUND)
        tag = kind.split()[0]
        texts = [rng.choice(others)[:rng.choice((20, 60, 300))] for _ in range(rng.randint(1, 5))]
        linked = rng.random() < 0.5 and "comment" not in kind
        body = "".join(f"<li><a href='#'>{t[:30]}</a></li>" if linked or tag == "ul" else f"<p>{t}</p>" for t in texts)
        if rng.random() < 0.4 and tag != "ul":
            body = f"<{(h := rng.choice(('h1', 'h2', 'h4')))}>{texts[0][:30]}</{h}>{body if rng.random() < 0.7 else ''}"
        return f"<{kind} data-article-label=0>{body}</{tag}>"

    def parts() -> str:
        """What articles elsewhere contain beside paragraphs: lists, quotes, tables and sections."""
        texts = [rng.choice(others)[:rng.choice((20, 80, 300))] for _ in range(3)]
        return rng.choice((
            "<ul>" + "".join(f"<li>{t}</li>" for t in texts) + "</ul>", f"<blockquote><p>{texts[0]}</p></blockquote>",
            f"<section><h2>{texts[0][:30]}</h2><p>{texts[1]}</p><p>{texts[2]}</p></section>",
            f"<table><tr><td>{texts[0]}</td><td>{texts[1]}</td></tr></table>", f"<div><p>{texts[0]}</p></div>"))

    for _ in range(2):
        kind = rng.choice(_CONTAINERS)
        within = around() if rng.random() < 0.4 else ""
        body = inner + "".join(parts() for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.3:
            body = f"<{(inside := rng.choice(_CONTAINERS))}>{body}</{inside.split()[0]}>"
        article = f"<{kind} data-article-label=1>{body}{within}</{kind.split()[0]}>"
        if rng.random() < 0.5:
            article = f"<div class='wrapper'>{article}{around()}</div>"
        pages.append("<body>" + "".join(around() for _ in range(rng.randint(1, 4))) + article
                     + "".join(around() for _ in range(rng.randint(1, 4))) + "</body>")
    return pages


def labelled_elements(html: str) -> tuple[np.ndarray, list[int]]:
    """Features and labels of the block elements of a training page."""
    nodes = elements(parse(html))
    labels: dict[int, int] = {}
    for node in nodes:
        labels[id(node)] = node.label if node.label is not None else labels.get(id(node.parent), 0)
    judged = [n for n in nodes if n.tag not in INLINE and n.tag not in VOID]
    return features(judged), [labels[id(n)] for n in judged]


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", max_pages: int = 300, trees: int = 15,
          depth: int = 4) -> ArticleModel | None:
    """Fit the trees on up to ``max_pages`` pages, picked by a hash of their id.

    Only pages that mark their article are used, unless there are none.  Returns
    None for a table without any HTML.
    """
    texts = pages.select(F.xxhash64(id_col).alias("h"), F.col(html_col).cast("string").alias("html")).where("html != ''")
    population = pages.count()
    picked = [r.html for r in lowest_hashes(texts.where(F.col("html").rlike(r"(?i)<(article|main)\b")), max_pages, population)
              or lowest_hashes(texts, max_pages, population)]
    if not picked:
        return None
    rng = random.Random(1)
    others = [t for html in picked for t in re.findall(r"<p\b[^>]*>([^<]{20,})", html)[:5]] or [
        t for html in picked for t in re.findall(r">([^<>]{40,})<", html)[:5]] or ["More to read, on this and other pages."]
    sets = [labelled_elements(page) for html in picked for page in training_pages(html, others, rng)]
    rows = pa.table({"row": [row for f, _ in sets for row in f.tolist()], "label": [float(x) for _, y in sets for x in y]})
    data = pages.sparkSession.createDataFrame(rows).select(
        array_to_vector("row").alias("features"), "label").coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(data)
    data.unpersist()
    return _as_arrays([t._call_java("rootNode") for t in model.trees], model.treeWeights, depth)


def _as_arrays(roots: list, weights: list[float], depth: int) -> ArticleModel:
    """Copy fitted trees out of the JVM, so that tasks can score a page while they hold it."""
    size = 2 ** (depth + 1)
    feature, left, right = (np.zeros((len(roots), size), np.int64) for _ in range(3))
    threshold, value = (np.zeros((len(roots), size)) for _ in range(2))
    for i, root in enumerate(roots):
        nodes = [root]
        for at, node in enumerate(nodes):
            value[i, at] = node.prediction() * weights[i]
            left[i, at] = right[i, at] = at
            if node.subtreeDepth():
                feature[i, at], threshold[i, at] = node.split().featureIndex(), node.split().threshold()
                left[i, at], right[i, at] = len(nodes), len(nodes) + 1
                nodes += [node.leftChild(), node.rightChild()]
    return ArticleModel(feature, threshold, left, right, value, depth)


def main_text(html: Column, model: ArticleModel | None) -> Column:
    """Main text of a page; empty for NULL, for pages without an article, and without a model (there is one if any page has HTML)."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(p) if model else "" for p in pages], dtype=object)

    return extract(html.cast("string"))
