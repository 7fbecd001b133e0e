"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its number
of words and the share of them inside links, the same for the blocks before and
after it, and the kind of container it stands in.  A decision tree, trained on
made-up pages, tells main text from the rest.
"""

from __future__ import annotations

import html
import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text_arrays import free_name, with_text_result

# Containers of a block: beside the text (menus, adverts, comments, ...), outside
# the page's article, on a page without an article element, and in the article.
ASIDE, OUTSIDE, PLAIN, ARTICLE = 0, 1, 2, 3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "object", "select", "button"}
# Elements that run within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ASIDE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog"}
# Words in a class, id or role that mark a container as standing beside the text,
# unless it turns out to hold the text (see ``_beside``).
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "copyright", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# With one of these, a name tells how the page is set up ("has-sidebar", "comments-open"), not what the container is.
STATES = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}
# What these names mark can be longer than the text itself, so they hold it only if nearly nothing is left elsewhere.
OFTEN_LONG = {"comment", "comments", "consent", "cookie", "cookies", "disqus", "replies", "reply"}
# Comments and teasers are often article elements too, which don't make them the article of the page.
OWN_ARTICLES = {"comment", "comments", "disqus", "promo", "promotion", "recommended", "related", "replies", "reply", "sponsor", "sponsored"}

# Made-up pages: (container, words, words in links, main text?) for each block in page order.
LABELLED_PAGES = [
    [(ASIDE, 1, 1, 0), (ASIDE, 2, 2, 0), (ASIDE, 9, 0, 0), (ARTICLE, 8, 0, 1), (ARTICLE, 90, 2, 1), (ARTICLE, 1, 0, 1), (ARTICLE, 60, 0, 1),
     (ASIDE, 12, 0, 0)],
    [(OUTSIDE, 3, 3, 0), (OUTSIDE, 20, 0, 0), (ARTICLE, 5, 0, 1), (ARTICLE, 2, 2, 1), (ARTICLE, 40, 38, 1), (ASIDE, 70, 0, 0), (ARTICLE, 4, 0, 1),
     (OUTSIDE, 30, 1, 0)],
    [(OUTSIDE, 60, 0, 0), (ARTICLE, 1, 0, 1), (ASIDE, 1, 0, 0), (ASIDE, 120, 3, 0), (OUTSIDE, 1, 1, 0)],
    [(PLAIN, 1, 1, 0), (PLAIN, 2, 2, 0), (PLAIN, 1, 1, 0), (PLAIN, 7, 0, 1), (PLAIN, 80, 2, 1), (PLAIN, 45, 0, 1), (PLAIN, 6, 0, 1),
     (PLAIN, 70, 4, 1), (PLAIN, 3, 3, 0), (PLAIN, 4, 4, 0), (ASIDE, 40, 0, 0)],
    [(PLAIN, 2, 2, 0), (PLAIN, 3, 3, 0), (PLAIN, 25, 0, 1), (PLAIN, 12, 0, 1), (PLAIN, 30, 3, 1), (PLAIN, 9, 9, 0), (PLAIN, 8, 8, 0)],
    [(ASIDE, 5, 5, 0), (PLAIN, 6, 0, 1), (PLAIN, 55, 0, 1), (PLAIN, 4, 0, 1), (PLAIN, 35, 0, 1), (ASIDE, 6, 1, 0)],
    [(PLAIN, 15, 0, 1)],
    [(PLAIN, 3, 0, 1)],
    [(PLAIN, 20, 19, 0), (PLAIN, 18, 16, 0), (PLAIN, 50, 1, 1), (PLAIN, 16, 15, 0)],
]


def composed_pages() -> list:
    """Made-up pages of unnamed containers, in which only lengths, links and neighbours tell text from the rest.

    The same blocks are all text in an article, and none is text outside or beside it.
    """
    pages = []
    for link, notice, text in itertools.product((1, 4, 12, 30, 120), (1, 6, 12, 22), (30, 50, 120)):
        for share in (0.5, 1):
            links, notices = (PLAIN, link, math.ceil(share * link), 0), (PLAIN, notice, 0, 0)
            paragraph, short, more = (PLAIN, text, text // 20, 1), (PLAIN, notice, 0, 1), (PLAIN, min(link, 12), min(link, 12), 0)
            linked = (PLAIN, text - 14, int(share * (text - 14)), 1)
            pages += [
                # Notices and teasers among links, then text with a linked paragraph and a line that links to more.
                [links, notices, links, notices, links, short, short, paragraph, short, paragraph, linked, paragraph, more, paragraph, links, links, notices],
                # Text right after links and right before them.
                [links, short, paragraph, links, links, paragraph, links, notices, links],
                [short, paragraph, short, links, links]]
    return pages + [
        [(place, words, linked, int(place == ARTICLE)) for _, words, linked, _ in page] for place in (ASIDE, OUTSIDE, ARTICLE) for page in pages]


def page_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The text blocks of a page as (text, container, words, words in links).

    An unclosed element ends with the container around it, and unclosed comments
    or hidden elements end with the page.  The time grows with the length of the
    page, also for broken markup.
    """
    found, inner, text, linked = [], [], [], []
    around: list[tuple[str, int, int]] = []
    # Containers with names that mark them, as (number of the one around it, names); the page itself is number 0.
    marked: list[tuple[int, frozenset[str]]] = [(0, frozenset())]
    opened: Counter[str] = Counter()
    place, mark, links, at, size = PLAIN, 0, 0, 0, len(page)
    # No tag ends after this, so nothing looks for its end there.
    last = page.rfind(">") + 1

    def close() -> None:
        if text:
            words = html.unescape("".join(text)).split()
            if words:
                found.append((" ".join(words), place, len(words), min(len(words), len(html.unescape(" ".join(linked)).split()))))
                inner.append(mark)
            text.clear()
            linked.clear()

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if links:
                linked.append(piece)

    while at < size:
        tag = _MARKUP.search(page, at, last)
        if tag is None:
            add(page[at:].partition("<!--")[0])
            break
        add(page[at:tag.start()])
        at = tag.end()
        if at == last and tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        name = (tag[2] or tag[5] or "").lower()
        closing = bool(tag[1] or tag[4])
        if not name:
            continue
        if name in HIDDEN:
            if not closing and not (tag[3] or tag[6] or "").endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at, last)
                at = end.end() if end else size
            continue
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if closing else 1
        if name in VOID:
            if name == "hr":
                close()
            continue
        if name in INLINE:
            continue
        close()
        links = 0
        if closing:
            while opened[name]:
                ended, place, mark = around.pop()
                opened[ended] -= 1
                if ended == name:
                    break
            continue
        if name in ("html", "body"):
            continue
        hidden, names = _described(tag[3] or tag[6] or "")
        if name == "form":
            names = names | {"form"}
        if name not in ("p", "li") or hidden or names:
            around.append((name, place, mark))
            opened[name] += 1
            place = ASIDE if hidden else _place_in(name, place)
            if names:
                marked.append((mark, names))
                mark = len(marked) - 1
    close()
    if len(marked) > 1:
        found = [(t, ASIDE if b else p, w, n) for (t, p, w, n), b in zip(found, _beside(found, inner, marked), strict=True)]
    if any(block[1] == ARTICLE for block in found):
        found = [(t, OUTSIDE if p == PLAIN else p, w, n) for t, p, w, n in found]
    return found


def _beside(blocks: list[tuple[str, int, int, int]], inner: list[int], marked: list[tuple[int, frozenset[str]]]) -> list[bool]:
    """Whether each block stands in a container that its name marks as beside the text.

    A name says nothing about a container that holds most of the page's text, and
    nothing at all if the containers with that name do so together, as where a page
    builder wraps every paragraph.  The text is what isn't linked in the page's
    article, or on the whole page if it has none.
    """
    own = [False]
    for around, names in marked[1:]:
        own.append(own[around] or not names.isdisjoint(OWN_ARTICLES))
    article = any(block[1] == ARTICLE and not own[mark] for block, mark in zip(blocks, inner, strict=True))
    weights = [words - links if place >= (ARTICLE if article else PLAIN) else 0 for _, place, words, links in blocks]
    total = sum(weights)

    def beside(name: str, inside: int) -> bool:
        return not total or inside <= (20 if name in OFTEN_LONG else 1) * (total - inside)

    held = [0] * len(marked)
    for weight, mark in zip(weights, inner, strict=True):
        held[mark] += weight
    for mark in range(len(marked) - 1, 0, -1):
        held[marked[mark][0]] += held[mark]
    left = [frozenset()]
    for (around, names), inside in zip(marked[1:], held[1:], strict=True):
        left.append(left[around].union(x for x in names if beside(x, inside)))
    together = Counter()
    for weight, mark in zip(weights, inner, strict=True):
        for name in left[mark]:
            together[name] += weight
    return [any(beside(name, together[name]) for name in left[mark]) for mark in inner]


def _described(attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether an element is hidden, and the names that mark it as beside the text."""
    names: frozenset[str] = frozenset()
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True, names
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True, names
        if name in ("class", "id", "role"):
            for token in value.split():
                parts = {x.lower() for x in _NAME_PARTS.findall(token)}
                if parts.isdisjoint(STATES):
                    names |= parts & ASIDE_NAMES
    return False, names


def _place_in(name: str, place: int) -> int:
    if place == ASIDE or name in ASIDE_ELEMENTS:
        return ASIDE
    if name in ("article", "main"):
        return ARTICLE
    return ASIDE if name == "header" and place != ARTICLE else place


def block_features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Per block: container, words and link density of itself, the one before and the one after."""
    rows = np.zeros((len(blocks) + 2, 3))
    if blocks:
        rows[1:-1] = blocks
    density = rows[:, 2] / np.maximum(rows[:, 1], 1)
    own = np.column_stack([rows[:, 1], density])
    return np.column_stack([rows[1:-1, 0], own[1:-1], own[:-2], own[2:]])


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8) -> tuple | float:
    """A decision tree as (feature, threshold, tree up to it, tree above it) or a share of label 1."""
    share = float(labels.mean()) if len(labels) else 0.0
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    if depth and 0 < share < 1:
        for feature in range(features.shape[1]):
            values = np.unique(features[:, feature])
            for threshold in (values[:-1] + values[1:]) / 2:
                low = features[:, feature] <= threshold
                impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
                if impurity < best[0]:
                    best = (impurity, feature, threshold)
    if best[1] is None:
        return share
    low = features[:, best[1]] <= best[2]
    return best[1], best[2], train_tree(features[low], labels[low], depth - 1), train_tree(features[~low], labels[~low], depth - 1)


def labelled_table() -> tuple[np.ndarray, np.ndarray]:
    pages = LABELLED_PAGES + composed_pages()
    features = np.concatenate([block_features([block[:3] for block in page]) for page in pages])
    return features, np.array([block[3] for page in pages for block in page], float)


def main_text(page: str | None, tree: tuple | float) -> str:
    """The blocks of a page that the tree takes for main text, one line each.

    If it takes none, the text is as short as a notice, and what isn't linked stays.
    """
    blocks = page_blocks(page or "")
    kept = []
    for (text, *_), row in zip(blocks, block_features([b[1:] for b in blocks]), strict=True):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(text)
    return "\n".join(kept or [text for text, place, words, linked in blocks if place == PLAIN and 2 * linked < words])


def extract_main_text(pages: DataFrame, *, page: str = "html", keep: list[str] | None = None, name: str = "text") -> DataFrame:
    """Columns ``keep`` of every page and its main text, empty for null pages and pages without any."""
    keep = [c for c in pages.columns if c != page] if keep is None else keep
    tree = train_tree(*labelled_table())
    found = free_name(pages, "found")

    def extract(texts: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array([main_text(x, tree) for x in texts.to_pylist()], pa.string())}

    return with_text_result(pages, page, extract, "text string", found, keep).select(
        *[f"`{c}`" for c in keep], F.col(f"{found}.text").alias(name))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page of the crawl and its length."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
