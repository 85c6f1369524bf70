"""The main text of web pages, by a wrapper for each host that is learned from the host's own pages.

Every page becomes a tree of its elements, in which repeated neighbours (paragraphs, list items) are one
node. Simple tree matching aligns the trees of a host and adds up to its template, whose nodes are slots
for text. Text that nearly all pages have in the same slot belongs to the template. Of the slots whose text
varies, those below menus, footers, adverts and the like are not content, as their elements' names tell, and
if an article element holds most of the rest, only its slots are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicgraph.llm.urls import host_and_path
from topicgraph.session import cut_lineage

#: Elements that only style or mark text: they neither begin nor end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt rtc
    ruby s samp small source span strike strong sub sup time track tt u var wbr""".split()
)
#: Elements that never hold text to read, and of them those whose content is not markup.
DROPPED = frozenset(
    "audio button canvas datalist form head iframe map math noscript object script select style svg template textarea title video".split()
)
RAW = frozenset("iframe noscript script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that is open when one of its own group begins ends there.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements around the content, and words in class, id or role that say the same of any element.
FRAME = frozenset("nav footer aside menu dialog".split())
HEADERS = frozenset("header masthead banner".split())
FRAME_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice
    notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer contentinfo complementary
    share sharing social related recommended newsletter subscribe signup login search pagination pager toolbar""".split()
)
COMMENTS = frozenset("comment comments respond replies disqus".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
MAIN = frozenset("article main".split())
#: Elements nested deeper count as part of the one at this depth.
DEPTH = 150

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# A node is [label, children]; a label is the element's name, with "!" behind it if it is part of the frame.
Node = list


def _label(tag: str, attributes: str, inside_main: bool) -> str:
    if tag in ("html", "body"):
        return tag
    words = set()
    if attributes:
        for found in NAMES.findall(attributes):
            words.update(re.split(r"[^a-z]+", "".join(found).lower()))
    frame = tag in FRAME or bool(words & COMMENTS)
    if not inside_main:
        frame |= tag == "header" or bool(words & HEADERS)
    if tag not in MAIN and not words & CONTENT_WORDS:
        frame |= bool(words & FRAME_WORDS)
    return f"{tag}!" if frame else tag


class Page:
    """``tree``, the page's elements, and ``blocks``: (number of the node in the tree, text, characters of it in links)."""

    def __init__(self, html: str):
        self.tree: Node = ["", []]
        # Open elements: (tag, node, place among the node's children up to which they are taken).
        self.open: list[list] = [["", self.tree, 0]]
        self.text: list[str] = []
        self.link, self.links = 0, 0
        self.found: list[tuple[Node, str, int]] = []
        self._read(html)
        number = {id(node): k for k, node in enumerate(walk(self.tree))}
        self.blocks = [(number[id(node)], text, links) for node, text, links in self.found]

    def _read(self, html: str) -> None:
        at, size, dropped = 0, len(html), []
        while at < size:
            tag = TAG.search(html, at)
            upto = tag.start() if tag else size
            if upto > at and not dropped:
                self.text.append(html[at:upto])
                self.links += (upto - at) if self.link else 0
            if not tag:
                break
            at = tag.end()
            close, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if name in DROPPED:
                if not close and name in RAW:
                    end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
                    at = end.end() if end else size
                elif not close and not attributes.endswith("/"):
                    dropped.append(name)
                elif close and name in dropped:
                    del dropped[len(dropped) - 1 - dropped[::-1].index(name) :]
            elif dropped and not (name == "body" and dropped == ["head"]):
                continue
            elif name in INLINE:
                if name == "a":
                    self.link = not close
                elif name == "br":
                    self.text.append(" ")
            else:
                dropped.clear()
                self._end_block()
                if close:
                    self._close(name)
                elif name not in VOID:
                    self._start(name, attributes)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.found.append((self.open[-1][1], text, min(self.links, len(text))))
        self.text, self.links = [], 0

    def _close(self, name: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == name:
                del self.open[k:]
                break

    def _start(self, name: str, attributes: str) -> None:
        if self.open[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            self.open.pop()
        ends = ENDS.get(name, "").split()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                del self.open[k:]
                if name != "tr":
                    break
            elif self.open[k][0] in ("ul", "ol", "dl", "table", "select", "body"):
                break
        if len(self.open) > DEPTH:
            return
        label = _label(name, attributes, any(x[0] in MAIN for x in self.open))
        above = self.open[-1]
        kids, place = above[1][1], above[2]
        for k in range(max(place - 1, 0), len(kids)):
            if kids[k][0] == label:
                break
        else:
            k = place
            kids.insert(k, [label, []])
        above[2] = k + 1
        self.open.append([name, kids[k], 0])


def walk(tree: Node) -> Iterator[Node]:
    """The nodes from top to bottom and left to right: a node's number is its place here."""
    yield tree
    for kid in tree[1]:
        yield from walk(kid)


def matched(a: Node, b: Node, memo: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two nodes with equal labels: how many nodes match, and which of their children do."""
    key = id(a), id(b)
    if key not in memo:
        left, right = a[1], b[1]
        if left == right:
            memo[key] = sum(1 for _ in walk(a)), [(i, i) for i in range(len(left))]
            return memo[key]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        gain = {}
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                most = max(best[i][j + 1], best[i + 1][j])
                if x[0] == y[0]:
                    gain[i, j] = matched(x, y, memo)[0]
                    most = max(most, best[i][j] + gain[i, j])
                best[i + 1][j + 1] = most
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if (i - 1, j - 1) in gain and best[i][j] == best[i - 1][j - 1] + gain[i - 1, j - 1]:
                i, j = i - 1, j - 1
                pairs.append((i, j))
            elif best[i][j] == best[i - 1][j]:
                i -= 1
            else:
                j -= 1
        memo[key] = 1 + best[-1][-1], pairs[::-1]
    return memo[key]


def merge(template: Node, tree: Node, memo: dict | None = None) -> None:
    """Add to ``template`` what ``tree`` has more, in its place."""
    memo = {} if memo is None else memo
    pairs = matched(template, tree, memo)[1]
    for i, j in pairs:
        merge(template[1][i], tree[1][j], memo)
    template[1] = _woven(template[1], tree[1], pairs)


def _woven(left: list[Node], right: list[Node], pairs: list[tuple[int, int]]) -> list[Node]:
    """Both lists in one, with each pair once."""
    out, i, j = [], 0, 0
    for a, b in [*pairs, (len(left), len(right))]:
        out += left[i:a] + right[j:b] + left[a : a + 1]
        i, j = a + 1, b + 1
    return out


@lru_cache(maxsize=4096)
def slots(tree: str, template: str) -> list[int]:
    """For each node of ``tree`` the number of the template's node that it matches, or -1."""
    a, b = json.loads(tree), json.loads(template)
    number = {id(node): k for k, node in enumerate(walk(b))}
    memo, found = {}, {}
    pairs = [(a, b)]
    while pairs:
        x, y = pairs.pop()
        found[id(x)] = number[id(y)]
        pairs += [(x[1][i], y[1][j]) for i, j in matched(x, y, memo)[1]]
    return [found.get(id(node), -1) for node in walk(a)]


class Wrapper:
    """What to take from a host's pages: the slots with content, and texts that belong to the template."""

    def __init__(self, template: str, texts: list[dict]):
        """``texts`` tells for each slot its characters outside links, and the hashes of what nearly all pages have there."""
        tree = json.loads(template)
        frame, main = [], []

        def mark(node: Node, inside: tuple[bool, bool]) -> None:
            inside = inside[0] or node[0].endswith("!"), inside[1] or node[0] in MAIN
            frame.append(inside[0])
            main.append(inside[1])
            for kid in node[1]:
                mark(kid, inside)

        mark(tree, (False, False))
        size = [0] * len(frame)
        self.constant = set()
        for slot in texts:
            size[slot["slot"]] = slot["size"]
            self.constant.update((slot["slot"], h) for h in slot["constant"])
        #: The slots outside the frame, and of them those in article elements if the host has most of its text there.
        self.rest = {k for k, f in enumerate(frame) if not f}
        articles = {k for k in self.rest if main[k]}
        self.articles = articles if 2 * sum(size[k] for k in articles) > sum(size[k] for k in self.rest) else set()

    def text(self, page: Page, place: list[int]) -> str:
        """The main text of a page whose nodes have the slots ``place``, a line for each block."""
        held = [(place[node], text) for node, text, _ in page.blocks if place[node] in self.articles]
        if not held:
            # Without an article element, a block that is mostly links leads elsewhere.
            held = [(place[node], text) for node, text, links in page.blocks if place[node] in self.rest and 2 * links <= len(text)]
        own = [b for b in held if (b[0], text_hash(b[1])) not in self.constant] if self.constant else held
        # Pages that are mostly the same text are copies, not a template.
        if 5 * sum(len(t) for _, t in own) < sum(len(t) for _, t in held):
            own = held
        return "\n".join(t for _, t in own)


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _templates(trees: DataFrame, parts: int = 32) -> DataFrame:
    """host, template: the trees of each host (host, tree) merged. A host's trees are merged in parts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, template = None, None
        for batch in batches:
            for name, tree in zip(batch.column("host").to_pylist(), batch.column("tree").to_pylist(), strict=True):
                if template is not None and name == host:
                    merge(template, json.loads(tree))
                    continue
                if template is not None:
                    yield pa.RecordBatch.from_pylist([{"host": host, "tree": json.dumps(template)}])
                host, template = name, json.loads(tree)
        if template is not None:
            yield pa.RecordBatch.from_pylist([{"host": host, "tree": json.dumps(template)}])

    part = F.pmod(F.xxhash64("tree"), F.lit(parts)).alias("part")
    dealt = trees.select("host", "tree", part).repartition("host", "part").sortWithinPartitions("host", "tree")
    some = dealt.select("host", "tree").mapInArrow(run, "host string, tree string")
    return some.repartition("host").sortWithinPartitions("host", "tree").mapInArrow(run, "host string, tree string").withColumnRenamed("tree", "template")


def learn_wrappers(pages: DataFrame, constant: float = 0.8, least_pages: int = 10) -> DataFrame:
    """host, template, texts for every host of ``pages`` (host, html).

    Text belongs to the template if a share ``constant`` of the host's pages have it in the same slot, where
    there are ``least_pages`` pages or more.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page, texts = Page(html.as_py() or ""), {}
                for node, text, links in page.blocks:
                    key = node, text_hash(text)
                    texts[key] = texts.get(key, 0) + len(text) - links
                rows = [{"node": n, "hash": h, "size": s} for (n, h), s in texts.items()]
                yield pa.RecordBatch.from_arrays([pa.array([host]), pa.array([json.dumps(page.tree)]), pa.array([rows], TEXTS)], ["host", "tree", "texts"])

    def place(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            found = [slots(*row) for row in zip(batch.column("tree").to_pylist(), batch.column("template").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(found, pa.list_(pa.int32()))], ["host", "tree", "slots"])

    texts = "array<struct<node:int,hash:bigint,size:bigint>>"
    found = cut_lineage(pages.select("host", "html").mapInArrow(read, f"host string, tree string, texts {texts}"))
    trees = cut_lineage(found.groupBy("host", "tree").agg(F.count("*").alias("pages")))
    templates = cut_lineage(_templates(trees))
    many = trees.groupBy("host").agg(F.sum("pages").alias("pages"))
    placed = trees.join(templates, "host").mapInArrow(place, "host string, tree string, slots array<int>")
    each = found.select("host", "tree", F.explode("texts").alias("x")).join(placed, ["host", "tree"])
    each = cut_lineage(each.groupBy("host", F.get("slots", F.col("x.node")).alias("slot"), F.col("x.hash").alias("hash")).agg(
        F.count("*").alias("n"), F.sum("x.size").alias("size")
    ))
    # Few texts recur on so many pages, so a host with very many pages brings few rows to the join.
    many = many.where(F.col("pages") >= least_pages)
    always = each.where(F.col("n") >= constant * least_pages).join(many, "host").where(F.col("n") >= constant * F.col("pages"))
    always = always.groupBy("host", "slot").agg(F.collect_list("hash").alias("constant"))
    slot = each.groupBy("host", "slot").agg(F.sum("size").alias("size")).join(always, ["host", "slot"], "left")
    slot = slot.withColumn("constant", F.coalesce("constant", F.array().cast("array<bigint>"))).groupBy("host").agg(F.collect_list(F.struct("slot", "size", "constant")).alias("slots"))
    return templates.join(slot, "host", "left").select("host", "template", F.to_json("slots").alias("slots"))


TEXTS = pa.list_(pa.struct([("node", pa.int32()), ("hash", pa.int64()), ("size", pa.int64())]))
BROADCAST_BYTES = 32 << 20


@lru_cache(maxsize=1024)
def _wrapper(template: str, slots: str | None) -> Wrapper:
    return Wrapper(template, json.loads(slots or "[]"))


def main_texts(pages: DataFrame, **options) -> DataFrame:
    """``pages`` (url, html) with the column text: the main text of each page, a line for each block.

    Character references are decoded, and white space within a block is one space. A null html and a page
    without content give an empty text. Pages with a null url or one without host are taken as one host's.
    Repeated rows count as several pages. A column ``text`` of ``pages`` is replaced; others may have any
    name. ``options`` are those of :func:`learn_wrappers`.

    What is learned about all hosts is sent to every task if it is small, else it is joined by host.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c.lower() != "text")).alias("row")
    kept = [c for c in pages.columns if c.lower() != "text"]
    pages = pages.select(row, "url", F.col("html").cast("string").alias("html")).withColumn("host", host_and_path()[0]).drop("url")
    wrappers = cut_lineage(learn_wrappers(pages, **options))
    size = wrappers.agg(F.sum(F.length("template") + F.coalesce(F.length("slots"), F.lit(0)))).first()[0] or 0
    wrappers = F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series, slots_: pd.Series) -> pd.Series:
        out = []
        for source, tree, found in zip(html, template, slots_, strict=True):
            page = Page(source or "")
            out.append(_wrapper(tree, found).text(page, slots(json.dumps(page.tree), tree)))
        return pd.Series(out, dtype=object)

    return pages.join(wrappers, "host").select(*(F.col(f"row.`{c}`") for c in kept), text("html", "template", "slots").alias("text"))
