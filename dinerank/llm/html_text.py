"""Main text of web pages by tag-path ratios.

Text length and punctuation are summed for every path of tags that leads to
text. Both are smoothed over the page, since content comes in runs, and fused
into one score, which the names of menus, adverts and the like lower to nothing.
The paths above the threshold are the content. Short blocks with a score, such as
headings, join it in the smallest section or article that holds it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without text for readers.
SILENT = "script style template noscript svg head iframe object canvas select textarea".split()
# Page furniture by element, and by the names in its class, id or role.
FURNITURE_TAGS = set("nav aside form footer header button dialog menu".split())
FURNITURE_NAMES = set(
    "ad ads adv advert advertisement advertising sponsor sponsored promo banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice notices notification "
    "alert popup modal overlay newsletter subscribe signup login form search share sharing social related "
    "recommended comment comments respond disqus replies pagination pager complementary contentinfo".split())
COMMENTS = {"comment", "comments", "respond", "disqus", "replies"}
# Inside an article these can also name its own sections, such as related work; then only long text counts.
OWN_SECTIONS = {"related", "search"}
# Words that may stand beside those in a name: site-footer and comments-area are furniture, has-sidebar is not.
PARTS = set(
    "area bar block bottom box buttons container global inner left links list main outer page posts primary right "
    "secondary section site top widget wrap wrapper".split())
# Inside the article these hold its own headings.
HEADERS = {"header", "masthead"}
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr "
    "ul".split())
# Elements that can hold a whole article, and those that can hold a whole page.
SECTIONS = {"article", "body", "center", "div", "html", "main", "section"}
FRAMES = SECTIONS | {"form", "table", "tbody", "tr", "td"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}

_silent = "|".join(SILENT)
_token = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_silent})\b[^>]*(?<=/)>|<({_silent})\b.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE)
_names = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_marks = re.compile(r"[.,;:!?…。，、؟]")


class Node:
    """An open or closed element; ``path`` names it and its ancestors."""

    __slots__ = ("tag", "parent", "path", "depth", "odd", "doubtful", "article", "size", "blocks")

    def __init__(self, tag: str, names: list[str], parent: Node | None):
        self.tag, self.parent = tag, parent
        words = [set(re.findall(r"[a-z]+", name)) for name in names]
        self.path = f"{parent.path if parent else ''}/{tag}" + "".join(f".{w}" for w in sorted(set().union(*words)))
        self.depth = parent.depth + 1 if parent else 0
        within = parent is not None and parent.article is not None
        odd = {tag} & FURNITURE_TAGS
        for found in words:
            if found <= FURNITURE_NAMES | PARTS:
                odd |= found & FURNITURE_NAMES
        self.odd = odd - HEADERS if within else odd
        self.doubtful = within and bool(self.odd) and self.odd <= OWN_SECTIONS
        # The innermost article or main element around the text.
        own = tag in ("article", "main") or {"main"} in words
        self.article = self if own else parent.article if parent else None
        # Characters and blocks of text inside.
        self.size = self.blocks = 0


def name_weights(blocks: list[tuple[Node, str]]) -> np.ndarray:
    """What names leave of each block's score: nothing in menus, adverts, comments and the like.

    A form or a named element that holds most of the page's text, in several
    blocks, is a frame around the page and not furniture. Comments are never one:
    they can be longer than their article. An article or main element doubles
    the score; a section whose name is in doubt keeps three quarters of it.
    """
    for node, text in blocks:
        while node:
            node.size += len(text)
            node.blocks += 1
            node = node.parent
    total = sum(len(text) for _, text in blocks)

    def weight(node: Node | None) -> float:
        left = 2.0 if node.article else 1.0
        while node:
            frame = node.blocks > 1 and 2 * node.size > total and node.tag in FRAMES and not node.odd & COMMENTS
            if node.odd and not frame:
                left *= 0.75 if node.doubtful else 0
            node = node.parent
        return left

    return np.array([weight(node) for node, _ in blocks])


def text_blocks(page: str) -> list[tuple[Node, str]]:
    """The page's blocks of text with the element that holds each, in page order."""
    node = Node("html", [], None)
    blocks: list[tuple[Node, str]] = []
    parts: list[str] = []
    holder = node
    last = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((holder, text))
        parts.clear()

    def read(piece: str) -> None:
        nonlocal holder
        if piece:
            if not any(part.strip() for part in parts):
                holder = node
            parts.append(piece)

    for match in _token.finditer(page):
        read(page[last : match.start()])
        last = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if match[2]:
            ancestor = node
            while ancestor.parent and ancestor.tag != tag:
                ancestor = ancestor.parent
            if ancestor.parent:
                node = ancestor.parent
        elif tag not in VOID and tag not in ("html", "body"):
            ended = ENDS.get(tag) or ({"p"} if tag in BLOCKS else set())
            ancestor = node
            while ended and ancestor.parent and ancestor.tag not in ended and (
                    ancestor.tag not in BLOCKS or tag in ENDS and ancestor.tag in ("p", "td", "th")):
                ancestor = ancestor.parent
            if ancestor.tag in ended and ancestor.parent:
                node = ancestor.parent
            names = " ".join("".join(found) for found in _names.findall(match[4])) if match[4] else ""
            node = Node(tag, names.lower().split(), node)
    # A tag that the page breaks off in is not text.
    rest = page[last:]
    read(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", rest))
    close()
    return blocks


def path_scores(blocks: list[tuple[Node, str]]) -> np.ndarray:
    """The fused ratio of every block's path: smoothed text length and punctuation per block, weighted by names."""
    weights = name_weights(blocks)
    scores = np.zeros(len(blocks))
    # Furniture neither lends to the text beside it nor borrows from it.
    content = np.flatnonzero(weights)
    if len(content):
        texts = [blocks[i][1] for i in content]
        _, numbers = np.unique([blocks[i][0].path for i in content], return_inverse=True)
        count = np.bincount(numbers)
        smooth = []
        for values in (list(map(len, texts)), [len(_marks.findall(text)) for text in texts]):
            ratio = (np.bincount(numbers, values) / count)[numbers]
            smooth.append(np.convolve(np.pad(ratio, 2, mode="edge"), np.array([1, 2, 4, 2, 1]) / 10, mode="valid"))
        fused = smooth[0] * (1 + smooth[1]) * weights[content]
        scores[content] = (np.bincount(numbers, fused) / count)[numbers]
    return scores


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = text_blocks(page or "")
    scores = path_scores(blocks)
    if not scores.any():
        return ""
    chosen = (scores > 0) & (scores >= scores[scores > 0].mean() / 2)
    nodes = [node for (node, _), good in zip(blocks, chosen) if good]
    root = nodes[0]
    for node in nodes[1:]:
        while root is not node:
            if root.depth >= node.depth:
                root = root.parent
            else:
                node = node.parent
    # Short neighbours in the same section or article belong to the content, such as headings beside long paragraphs.
    while root.parent and root.tag not in SECTIONS:
        root = root.parent
    root = root.article or root
    articles = {id(node.article) for node in nodes}
    # Elements with content, up to the page.
    filled = set()
    for node in nodes:
        while node and id(node) not in filled:
            filled.add(id(node))
            node = node.parent

    def joins(node: Node | None) -> bool:
        # An article of its own without content is a teaser for another page.
        if node.article and node.article is not root.article and id(node.article) not in articles:
            return False
        while node and node.depth > root.depth:
            if node.doubtful and id(node) not in filled:
                return False
            node = node.parent
        return node is root

    taken = [good or score > 0 and joins(node) for (node, _), good, score in zip(blocks, chosen, scores)]
    # A title in an element of its own starts the content, if no furniture lies between.
    first = taken.index(True)
    start = first
    while start and scores[start - 1] > 0 and not (blocks[start - 1][0].article and id(blocks[start - 1][0].article) not in articles):
        start -= 1
        if blocks[start][0].tag == "h1":
            taken[start:first] = [True] * (first - start)
            break
    return "\n".join(text for (_, text), good in zip(blocks, taken) if good)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` without its html and with text and n_chars, its code points.

    White space inside a block becomes one space; character references are
    decoded. A null, empty or textless page has an empty text. Every row is
    kept, repeated ones too; earlier columns named text or n_chars are replaced.
    """
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    schema = pages.select(*others).withColumn("text", F.lit("")).withColumn("n_chars", F.lit(0).cast("long")).schema

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("__html")]
            yield batch.assign(text=texts, n_chars=[len(text) for text in texts])

    return pages.select(*others, F.col(html_column).alias("__html")).mapInPandas(extract, schema)
