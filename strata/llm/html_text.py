"""Extract the main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags. Every block is described
by its word count and link density, those of the blocks before and after it,
and whether it lies in an article or in a part of the page that is named as a
menu, footer, advert, form, comment list or the like. A decision tree, trained
on the small table of labelled blocks below, tells text from the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table

# Blocks of ten invented pages, hand-labelled: where the block lies (article,
# boilerplate, elsewhere), its words, how many of them are links, 1 for text.
LABELLED_PAGES = (
    (("boilerplate", 6, 6, 0), ("boilerplate", 12, 0, 0), ("article", 9, 0, 1), ("article", 80, 2, 1), ("article", 1, 0, 1), ("boilerplate", 14, 1, 0)),
    (("boilerplate", 1, 1, 0), ("boilerplate", 1, 1, 0), ("article", 2, 0, 1), ("article", 3, 3, 1), ("article", 240, 0, 1), ("boilerplate", 30, 0, 0), ("boilerplate", 55, 4, 0)),
    (("elsewhere", 3, 3, 0), ("elsewhere", 2, 2, 0), ("elsewhere", 60, 1, 1), ("elsewhere", 45, 0, 1), ("elsewhere", 70, 6, 1), ("elsewhere", 5, 4, 0), ("elsewhere", 6, 0, 0)),
    (("elsewhere", 1, 1, 0), ("elsewhere", 1, 1, 0), ("elsewhere", 35, 0, 1), ("elsewhere", 8, 0, 1), ("elsewhere", 90, 3, 1), ("elsewhere", 4, 4, 0), ("elsewhere", 3, 3, 0)),
    (("boilerplate", 200, 3, 0), ("boilerplate", 120, 0, 0), ("article", 40, 0, 1), ("article", 6, 0, 1), ("boilerplate", 90, 0, 0), ("boilerplate", 8, 8, 0)),
    (("elsewhere", 5, 0, 0), ("elsewhere", 4, 4, 0), ("elsewhere", 25, 0, 1), ("elsewhere", 30, 2, 1), ("elsewhere", 12, 0, 1), ("elsewhere", 28, 0, 1), ("elsewhere", 2, 1, 0)),
    (("boilerplate", 3, 0, 0), ("article", 4, 0, 1), ("article", 15, 15, 1), ("article", 300, 20, 1), ("article", 2, 0, 1), ("boilerplate", 2, 2, 0), ("boilerplate", 9, 0, 0)),
    (("elsewhere", 20, 18, 0), ("elsewhere", 16, 15, 0), ("elsewhere", 150, 4, 1), ("elsewhere", 22, 20, 0), ("elsewhere", 7, 7, 0)),
    (("boilerplate", 25, 25, 0), ("elsewhere", 50, 2, 1), ("elsewhere", 3, 0, 1), ("elsewhere", 65, 0, 1), ("boilerplate", 40, 0, 0), ("boilerplate", 12, 2, 0)),
    (("article", 1, 0, 1), ("article", 1, 0, 1), ("article", 5, 1, 1), ("boilerplate", 1, 0, 0), ("boilerplate", 18, 2, 0), ("elsewhere", 3, 3, 0)),
)
TREE_DEPTH = 6

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset(
    "head title script style template noscript svg math iframe object canvas audio video select button textarea datalist".split()
)
HEAD_TAGS = frozenset("html head base basefont bgsound link meta title script style template noscript noframes".split())
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "form", "dialog", "menu"))
NAMED_TAGS = UNSEEN_TAGS | CONTENT_TAGS | BOILERPLATE_TAGS | {"header"}
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split()
)
# Words in a class or id that name parts of a page other than its text.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement adsense advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice popup modal overlay newsletter subscribe subscription sidebar widget menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header masthead comment comments disqus respond replies share sharing social related "
    "recommended recommendations login signup toolbar pagination pager copyright disclaimer".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    unseen: bool = False
    firm: bool = False  # boilerplate whatever it holds, or inside of such
    named: bool = False  # boilerplate by a class or id that a wrapper of the text may carry too
    holds_article: bool = False
    words: int = 0  # without those in firm boilerplate
    place: str = "elsewhere"


@dataclass(eq=False, slots=True)
class Block:
    inside: _Element | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def find_places(elements: list[_Element], blocks: list[tuple[Block, int]]) -> None:
    """Set the place of every element, given in the order of their start tags; blocks come with their words.

    A part named as boilerplate is none if it wraps an article, or most of the
    words of the article it lies in. On a page without articles, the page
    takes the article's part.
    """
    page_words = 0
    for block, words in blocks:
        if block.inside:
            block.inside.words += words
        else:
            page_words += words
    for element in reversed(elements):
        if element.parent is None:
            page_words += element.words * (not element.firm)
        elif not element.firm:
            element.parent.words += element.words
    if any(e.tag in CONTENT_TAGS and e.words and not e.firm for e in elements):
        page_words = math.inf
    article_words: dict[_Element | None, float] = {None: page_words}
    for element in elements:
        parent = element.parent
        around = article_words[parent]
        wraps = element.holds_article or 2 * element.words > around
        if element.firm or parent and parent.place == "boilerplate" or element.named and not wraps:
            element.place = "boilerplate"
        elif element.tag in CONTENT_TAGS:
            element.place = "article"
        elif parent:
            element.place = parent.place
        article_words[element] = element.words if element.tag in CONTENT_TAGS else around


class _Blocks(HTMLParser):
    """Cuts a page into blocks; copes with tags that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top: _Element | None = None
        self.open: Counter[str] = Counter()
        self.elements: list[_Element] = []
        self.blocks = [Block(None)]

    def _cut(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block(self.top))
        else:
            self.blocks[-1].inside = self.top

    def _end_head(self) -> None:
        """Its end tag may be left out; what can't stand in a head ends it."""
        self._close("head")
        self._cut()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["head"] and (tag == "body" or self.top.tag == "head" and tag not in HEAD_TAGS):
            self._end_head()
        if tag in ("p", "li") and self.open[tag]:
            self._close(tag, within=("ul", "ol"))
        if tag not in VOID_TAGS:
            parent = self.top
            if attrs or tag in NAMED_TAGS:
                self.top = self._element(tag, dict(attrs))
            else:
                self.top = _Element(tag, parent, bool(parent and parent.unseen), bool(parent and parent.firm))
            self.elements.append(self.top)
            self.open[tag] += 1
        if tag not in INLINE_TAGS:
            self._cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self.top
        element = _Element(tag, parent, tag in UNSEEN_TAGS or bool(parent and parent.unseen), bool(parent and parent.firm))
        if tag in ("html", "body") or tag in INLINE_TAGS and not attrs.keys() & {"class", "id", "role", "hidden", "style"}:
            return element
        names = {n.lower() for k in ("class", "id") for n in _NAME.findall(attrs.get(k) or "")}
        in_article = any(self.open[t] for t in CONTENT_TAGS)
        if in_article or tag in CONTENT_TAGS:  # there, a header holds the headline
            names.discard("header")
        hidden = "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or "")
        firm = tag in BOILERPLATE_TAGS or (attrs.get("role") or "").lower() in BOILERPLATE_ROLES
        firm = firm or bool(hidden) or bool(names & COMMENT_NAMES) or (tag == "header" and not in_article)
        element.firm = element.firm or firm
        element.named = tag not in CONTENT_TAGS and bool(names & BOILERPLATE_NAMES)
        if tag in CONTENT_TAGS:
            while parent and not parent.holds_article:
                parent.holds_article = True
                parent = parent.parent
        return element

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        element = self.top
        while element and element.tag != tag:
            if element.tag in within or (tag in ("p", *INLINE_TAGS) and element.tag not in INLINE_TAGS and element.tag != "p"):
                return
            element = element.parent
        while element and self.top is not element.parent:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            self._close(tag)
        if tag not in INLINE_TAGS:
            self._cut()

    def handle_data(self, data: str) -> None:
        if self.top and self.top.tag == "head" and data.strip():
            self._end_head()
        if not (self.top and self.top.unseen):
            self.blocks[-1].parts.append(data)
            if self.open["a"]:
                self.blocks[-1].linked += len(data.split())


def _features(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """A row per block ``(place, words, linked words)``; missing neighbours have no words."""
    own = np.array([(words, linked / max(words, 1)) for _, words, linked in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    places = np.array([(p == "article", p == "boilerplate") for p, _, _ in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), places])


def _grow(rows: np.ndarray, labels: np.ndarray, depth: int) -> tuple | int:
    """A tree ``(feature, limit, up to it, above it)`` whose leaves are labels; splits by Gini impurity."""
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = labels[rows[:, feature] <= limit]
            high = labels[rows[:, feature] > limit]
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (low, high))
            best = min(best, (impurity, feature, limit))
    _, feature, limit = best
    left = rows[:, feature] <= limit
    if left.all() or not left.any():
        return int(labels.mean() >= 0.5)
    return feature, float(limit), _grow(rows[left], labels[left], depth - 1), _grow(rows[~left], labels[~left], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | int:
    rows = np.vstack([_features([b[:3] for b in page]) for page in LABELLED_PAGES])
    labels = np.array([b[3] for page in LABELLED_PAGES for b in page])
    return _grow(rows, labels, TREE_DEPTH)


def _is_text(tree: tuple | int, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return bool(tree)


def main_text(html: str | None) -> str:
    """The page's text: its text blocks in order, joined by one space; empty if there are none."""
    if not html:
        return ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and (html[cut + 1 : cut + 2].isalpha() or html[cut + 1 : cut + 2] in ("/", "!")):
        html = html[:cut]  # a tag that the page ends within
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(block, " ".join("".join(block.parts).split())) for block in parser.blocks]
    blocks = [(block, text) for block, text in blocks if text]
    if not blocks:
        return ""
    counted = [(block, text.count(" ") + 1) for block, text in blocks]
    find_places(parser.elements, counted)
    rows = _features([(block.inside.place if block.inside else "elsewhere", words, block.linked) for block, words in counted])
    tree = trained_tree()
    return " ".join(text for (_, text), row in zip(blocks, rows.tolist(), strict=True) if _is_text(tree, row))


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(html: Column) -> Column:
    """Main text of each page; empty for NULL, for an empty page and for one without text."""
    return F.pandas_udf(_main_texts, "string")(html)


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
