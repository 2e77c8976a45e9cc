"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text between block-level tags. A linear classifier
turns where a block stands and what it looks like into log-odds of being content;
their size is what it costs to label the block the other way. Neighbouring
blocks, and blocks with a common parent, cost something if their labels differ.
The cheapest labelling of the whole page is a minimum cut between content and
boilerplate, found by maximum flow.

``train`` learns the classifier from pages that mark their article: each is also
read as if it had no class names, no semantic tags or neither, with the labels of
the page as it is. So the weights also suit pages that mark nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tags that stand within a line of text and don't end a block.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr br""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never shown as part of a page.
HIDDEN = set("script style template noscript head title iframe object svg canvas audio video math".split())
#: Tags that can stand in the head of a page; any other one ends it, as its end tag is optional.
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
BOILERPLATE = set("nav footer aside form menu dialog button select textarea fieldset datalist".split())
#: Parts of class names, ids and roles that mark what is not the article.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|banners?|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|copyright|dialog|disqus|footer|gdpr|hidden|legal|login|masthead|menus?|modal|nav|navbar|navigation|newsletter|"
    r"notices?|notification|pager|pagination|paywall|popup|promos?|promoted|recommended|related|replies|reply|respond|search|"
    r"share|sharing|sidebars?|signup|skip|social|sponsor|sponsored|subscribe|tags|toolbar|widgets?)(?:$|[\s_-])", re.IGNORECASE)
#: Names that say how a page is laid out or what state it is in, not what stands in the element.
LAYOUT = re.compile(r"(?<!\S)(?:(?:\S*[_-])?(?:with|without|has|no)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)|--\S+", re.IGNORECASE)
#: Names that say what an article is about; elsewhere the same prefixes can also name a list of categories.
TOPIC = re.compile(r"(?<!\S)(?:category|cat|tag|tagged|topic)[_-]\S+", re.IGNORECASE)
TOPIC_OR_LIST = re.compile(TOPIC.pattern.replace(r"\S+", r"(?!(?:menu|nav|pag|search|sidebar|widget))\S+"), re.IGNORECASE)
#: What can hold articles that are not the page's own: comments, lists of other pages, and columns beside the main one.
OTHERS = re.compile(
    r"(?:^|[\s_-])(?:comments?|disqus|promos?|promoted|recommended|related|replies|reply|respond|sponsor|sponsored)(?:$|[\s_-])|"
    r"(?<!\S)(?:ads?|adverts?|advertisements?|banners?|complementary|contentinfo|dialog|footer|menus?|modal|nav|navbar|navigation|"
    r"newsletter|popup|sidebars?|widgets?)(?!\S)", re.IGNORECASE)

MARKS = ("article", "boilerplate", "header")
#: What a block looks like; weighed apart on pages with an article element and on those without.
LOOKS = ("bias", "links", "words", "heading", "share", "first", "last", "copyright", "paragraph")
#: Log-odds of the classifier before it learns; those not named are 0.
WEIGHTS = {"bias": -0.5, "article": 5.0, "boilerplate": -12.0, "header": -4.0, "links": -3.0, "words": 0.1, "heading": 0.5}
PRIOR = np.array([WEIGHTS.get(name, 0.0) for name in (*MARKS, *LOOKS, *LOOKS)])
MOST_WORDS = 30
#: Pages that the classifier is learned from, at most.
SAMPLE = 300
#: How strongly learned weights are drawn to those before learning.
PULL = 0.1
SEMANTIC = set("article main section header footer nav aside".split())
#: What different labels of two blocks cost: next to each other, and with the same parent.
NEXT, SIBLING = 0.3, 0.7


@dataclass
class Block:
    text: str
    parent: int
    marks: frozenset[str]
    links: float
    paragraph: bool


class _Blocks(HTMLParser):
    """Collects the text blocks of a page, if asked without regard to its names or semantic tags."""

    def __init__(self, names: bool = True, semantic: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.semantic = names, semantic
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, int, frozenset[str]]] = [("", 0, frozenset())]  # tag, number, marks with those of its parents
        self.count, self.text, self.links = 0, [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tag = "div" if tag in SEMANTIC and not self.semantic else tag
        attrs = attrs if self.names else [x for x in attrs if x[0] not in ("class", "id", "role", "itemprop")]
        if tag == "body" or self.stack[-1][0] == "head" and tag not in HEAD:
            self.leave({"head"}, set())
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "dt", "dd", "option", "tr", "td", "th"):  # these end one another
                self.leave({"p"} if tag == "p" else {tag, "p"}, {"ul", "ol", "dl", "table", "div", "article", "section", "select"})
        self.count += 1
        self.stack.append((tag, self.count, self.inherited(tag, dict(attrs)) | self.marks(tag, dict(attrs))))

    def inherited(self, tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
        """The marks of the parents, without those that an article is free of although it stands inside them."""
        marks = self.stack[-1][2]
        if tag == "main" or attrs.get("role") == "main":
            return marks - {"boilerplate", "others", "header"}
        if (tag == "article" or attrs.get("itemprop") == "articleBody") and "others" not in marks:
            return marks - {"boilerplate", "header"}
        return marks

    def marks(self, tag: str, attrs: dict[str, str | None]) -> set[str]:
        found = set()
        if tag in HIDDEN or "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
            found.add("hidden")
        named = LAYOUT.sub("", " ".join(attrs.get(name) or "" for name in ("class", "id", "role")))
        named = (TOPIC if tag == "article" else TOPIC_OR_LIST).sub("", named)
        if tag not in ("html", "body", "main") and (tag in BOILERPLATE or NAMES.search(named)):
            found.add("boilerplate")
            if tag in BOILERPLATE - {"form", "fieldset"} or OTHERS.search(named):  # a form can hold a whole page
                found.add("others")
        if tag in ("article", "main") or attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody":
            found.add("article")
        if tag == "header" and "article" not in self.stack[-1][2]:
            found.add("header")
        if re.fullmatch("h[1-6]", tag):
            found.add("heading")
        if tag == "a":
            found.add("link")
        return found

    def handle_endtag(self, tag: str) -> None:
        tag = "div" if tag in SEMANTIC and not self.semantic else tag
        if tag not in INLINE:
            self.end_block()
        self.leave({tag}, set() if tag not in INLINE else {"p", "li", "td", "div", "article", "section"})

    def leave(self, tags: set[str], within: set[str]) -> None:
        """Leave the innermost element of ``tags`` unless one of ``within`` is open inside it."""
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in tags:
                del self.stack[at:]
                return
            if self.stack[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self.leave({"head"}, set())
        if "hidden" not in self.stack[-1][2]:
            self.text.append(data)
            self.links += len(data) * ("link" in self.stack[-1][2])

    def end_block(self) -> None:
        whole = "".join(self.text)
        text = " ".join(whole.split())
        if text:
            own, *outer = islice((x for x in reversed(self.stack) if x[0] not in INLINE), 2)
            self.blocks.append(Block(text, outer[0][1] if outer else 0, self.stack[-1][2], self.links / len(whole), own[0] == "p"))
        self.text, self.links = [], 0


def minimum_cut(scores: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the side of the source.

    A node with a positive score is tied to the source, one with a negative score
    to the sink; ``links`` have a capacity in both directions. Flow is sent to the
    sink's nodes one at a time. What such a node can't get more flow from lies
    on the sink's side for good, so it is not searched again.
    """
    left, room = list(scores), defaultdict(dict)
    for a, b, capacity in links:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    source = [True] * len(scores)
    for sink in range(len(scores)):
        while source[sink] and left[sink] < 0:
            to, queue, found = {sink: sink}, deque([sink]), None
            while queue and found is None:
                at = queue.popleft()
                for near in room[at]:
                    if near not in to and source[near] and room[near][at] > 1e-9:
                        to[near] = at
                        if left[near] > 1e-9:
                            found = near
                            break
                        queue.append(near)
            if found is None:
                for node in to:
                    source[node] = False
                break
            path = [found]
            while path[-1] != sink:
                path.append(to[path[-1]])
            flow = min(left[found], -left[sink], *(room[a][b] for a, b in zip(path, path[1:], strict=False)))
            for a, b in zip(path, path[1:], strict=False):
                room[a][b] -= flow
                room[b][a] += flow
            left[found] -= flow
            left[sink] += flow
    return source


def _read(html: str | None, **ignore: bool) -> list[Block]:
    page = _Blocks(**ignore)
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its marks, then its looks in one of two places."""
    out = np.zeros((len(blocks), len(PRIOR)))
    if not blocks:
        return out
    words = np.array([block.text.count(" ") + 1 for block in blocks])
    looks = np.zeros((len(blocks), len(LOOKS)))
    looks[:, 0] = 1
    looks[:, 1] = [block.links for block in blocks]
    looks[:, 2] = np.minimum(words, MOST_WORDS)
    looks[:, 3] = ["heading" in block.marks for block in blocks]
    looks[:, 4] = words / words.max()
    looks[0, 5] = looks[-1, 6] = 1
    looks[:, 7] = ["\N{COPYRIGHT SIGN}" in block.text for block in blocks]
    looks[:, 8] = [block.paragraph for block in blocks]
    for i, mark in enumerate(MARKS):
        out[:, i] = [mark in block.marks for block in blocks]
    at = len(MARKS) + len(LOOKS) * (not out[:, 0].any())
    out[:, at:at + len(LOOKS)] = looks
    return out


def _label(blocks: list[Block], weights: np.ndarray) -> list[bool]:
    """Which blocks are content, by the minimum cut."""
    links, last = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)], {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            links.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return minimum_cut((_features(blocks) @ weights).tolist(), links)


def main_text(html: str | None, weights: np.ndarray = PRIOR) -> str:
    """The article of a page: its blocks in order, joined by blanks; empty if there is none."""
    blocks = _read(html)
    return " ".join(block.text for block, content in zip(blocks, _label(blocks, weights), strict=True) if content)


def sample_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> list[str]:
    """The html of up to ``SAMPLE`` pages, picked by a hash of their ids; rows without an id or html are left out."""
    ids = pages.select(F.col(id_col).alias("id")).where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    picked = pages.where(F.col(id_col).isin([row.id for row in ids.collect()]) & F.col(html_col).isNotNull())
    return [row.html for row in picked.select(F.col(html_col).alias("html")).limit(SAMPLE).collect()]


def train(pages: list[str]) -> np.ndarray:
    """The classifier's weights, learned from those of ``pages`` that have an article element; without any, those before learning."""
    rows, labels = [np.zeros((0, len(PRIOR)))], [np.zeros(0)]
    for html in pages:
        blocks = _read(html)
        if not any("article" in block.marks for block in blocks):
            continue
        content = np.array(_label(blocks, PRIOR), float)
        for names, semantic in ((True, True), (False, True), (True, False), (False, False)):
            seen = _read(html, names=names, semantic=semantic)
            if len(seen) == len(blocks):
                rows.append(_features(seen))
                labels.append(content)
    x, y, weights = np.concatenate(rows), np.concatenate(labels), PRIOR.copy()
    for _ in range(30):  # Newton's method
        odds = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - odds) - PULL * (weights - PRIOR)
        weights += np.linalg.solve((x.T * (odds * (1 - odds))) @ x + PULL * np.eye(len(PRIOR)), slope)
    return weights


def extract(pages: DataFrame, html_col: str = "html", weights: np.ndarray = PRIOR) -> DataFrame:
    """``pages`` with the column ``text``, the main text of each page; an older column of this name is replaced.

    Null and empty pages, and pages without an article, have an empty text. Repeated
    rows are kept, and very long pages are read whole. ``weights`` are those of ``train``.
    """
    columns = [c for c in pages.columns if c != "text"]
    schema = T.StructType([*(pages.schema[c] for c in columns), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), weights) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*columns, "text"])

    rows = pages.select(F.col(html_col).alias("html"), *(F.col(f"`{c}`").alias(f"column {i}") for i, c in enumerate(columns)))
    return rows.mapInArrow(run, schema)
