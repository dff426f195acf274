"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut at its block elements into a flat list of texts.  Each block is described by its number
of words and its share of linked characters, those of the blocks before and after it, and the kind of
element around it.  A decision tree, trained on the labelled blocks below, tells text from furniture.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks labelled by hand.  Columns: the element around the block (1 an article, 0 none that tells, -1 a menu,
#: footer, advert, form or the like), words, linked share, words and linked share of the block before and of the
#: block after, and whether the block is main text.
LABELLED_BLOCKS = """
 1   9 0.0   0 0.0  60 0.0 1
 1  60 0.0   9 0.0  80 0.0 1
 1   1 0.0  60 0.0  70 0.0 1
 1   2 0.0   3 0.0   0 0.0 1
 1 120 0.1  40 0.0  30 0.0 1
 1  12 1.0  80 0.0  70 0.0 1
 1   3 0.0   4 1.0  50 0.0 1
 1   1 0.0   1 1.0   9 0.0 1
 1   5 0.4   9 0.0  10 0.0 1
 1   4 1.0   3 1.0   4 1.0 1
 1   2 1.0   2 1.0   3 1.0 1
 1   6 1.0   5 1.0   7 1.0 1
 1  30 0.0   4 1.0   2 1.0 1
-1   1 1.0   1 1.0   1 1.0 0
-1   2 1.0   0 0.0   1 1.0 0
-1  12 0.0   1 1.0   9 0.0 0
-1   3 0.0   2 1.0  12 0.0 0
-1  25 0.0  70 0.0   0 0.0 0
-1  60 0.0  80 0.0   9 0.0 0
-1 150 0.1 100 0.0  90 0.0 0
-1   1 0.0   1 0.0   1 0.0 0
-1   8 0.3  40 0.0   0 0.0 0
 0  70 0.0   8 0.0  60 0.0 1
 0  45 0.1  70 0.0  30 0.0 1
 0 110 0.0   3 1.0   2 1.0 1
 0  25 0.0  40 0.0  45 0.0 1
 0   8 0.0  60 0.0  70 0.0 1
 0   8 0.0   2 1.0  70 0.0 1
 0   4 0.0  40 0.0  50 0.0 1
 0  16 0.2  30 0.0  40 0.1 1
 0  40 0.0  60 0.0   0 0.0 1
 0  85 0.0  30 0.0  20 0.0 1
 0  30 0.0  50 0.0   8 1.0 1
 0  60 0.0   3 1.0   5 0.0 1
 0  13 0.0  45 0.0   3 0.0 1
 0  14 0.0  12 0.0  13 0.0 1
 0  20 0.1   2 1.0   2 1.0 1
 0   6 0.0  60 0.0   0 0.0 1
 0   3 0.0  50 0.0   4 1.0 1
 0   9 0.0  30 0.0   9 0.0 1
 0   5 0.0   0 0.0  40 0.0 1
 0   2 1.0   2 1.0   3 1.0 0
 0   3 1.0   2 1.0  60 0.0 0
 0   2 0.0   3 1.0   2 1.0 0
 0   5 0.0   2 1.0   4 0.0 0
 0   4 0.0   5 0.0   3 0.0 0
 0   6 0.0   3 0.0   0 0.0 0
 0   9 0.8  60 0.0   4 1.0 0
 0  30 0.9   8 1.0  20 0.9 0
 0  10 0.0   4 0.0   2 1.0 0
"""

#: Elements whose content is never text, and those that break a text into blocks.
_UNSEEN = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|title"
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE = frozenset("nav footer aside form menu dialog".split())
_TEXT = frozenset("article main".split())
#: Elements that an element of the same line closes if they are open, up to the next list or table around it.
_CLOSED = {x: line.split() for line in ("li", "dt dd", "td th", "tr", "option") for x in line.split()}
_LISTS = frozenset("ul ol menu dl table".split())
_FURNITURE_WORDS = (
    "ad|ads|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|gdpr|sidebar|comments?|disqus|share|social|related|"
    "breadcrumbs?|menu|nav|navbar|navigation|footer|popup|modal|newsletter|subscribe|widget|login|search"
)
#: Whole names: a furniture word, alone or with words that only say where or what part it is, as in "site-footer" and "comments-area".
_FURNITURE_NAMES = re.compile(
    rf"(?:^|\s)(?:(?:site|page|main|primary|secondary|top|bottom|global|post|entry|article|blog|user)[_-]+)*(?:{_FURNITURE_WORDS})"
    rf"(?:[_-]+(?:{_FURNITURE_WORDS}|area|list|item|box|bar|block|container|wrapper|wrap|inner|section|form|buttons?|links?|posts?|articles?|"
    r"content|title|header|body|text|top|bottom|left|right|primary|secondary|main|\d\w*))*(?:$|\s)",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Attributes of a tag.  A quoted value of any length follows an equals sign; other quotes are ordinary characters.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_PARTS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b{_ATTRIBUTES}(?<=/)>|<({_UNSEEN})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)({_ATTRIBUTES})>|<[!?/a-z][^>]*(?:>|\Z)|([^<]+|<)""",
    re.I | re.S,
)


@dataclass
class Block:
    text: str
    linked: int
    around: int


def _close_before(name: str, open_elements: list[tuple[str, int, bool]]) -> None:
    """Close what ends where an element ``name`` begins, though its end tag is missing: a paragraph, and items of the same list."""
    if open_elements and open_elements[-1][0] == "p":
        open_elements.pop()
    for k in range(len(open_elements) - 1, -1, -1):
        if open_elements[k][0] in _LISTS:
            break
        if open_elements[k][0] in _CLOSED.get(name, ()):
            del open_elements[k:]
            break


def text_blocks(html: str) -> list[Block]:
    """The texts between a page's block elements, in page order, references decoded and white space single."""
    blocks: list[Block] = []
    words: list[str] = []
    linked: list[str] = []
    # Name, kind, and whether only the name of a wrapper around the page's first article made it furniture.
    open_elements: list[tuple[str, int, bool]] = []
    around = links = 0
    text_seen = False

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append(Block(text, len(" ".join(unescape("".join(linked)).split())), around))
        words.clear()
        linked.clear()

    for part in _PARTS.finditer(html):
        unseen, end, name, attributes, text = part.groups()
        if text:
            words.append(text)
            if links:
                linked.append(text)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if end else 1
        if name not in _BLOCKS:
            continue
        close()
        if end:
            if any(x == name for x, *_ in open_elements):
                while open_elements.pop()[0] != name:
                    pass
        elif name not in _VOID:
            _close_before(name, open_elements)
            kind, wrapper = open_elements[-1][1:] if open_elements else (0, False)
            names = " ".join("".join(x) for x in _NAMES.findall(attributes)) if attributes else ""
            if name in _TEXT:
                if kind == 0 or wrapper:
                    kind, wrapper = 1, False
                text_seen = True
            elif name in _FURNITURE or name == "header" and kind == 0:
                kind, wrapper = -1, False
            elif names and name not in ("body", "html") and _FURNITURE_NAMES.search(names):
                kind, wrapper = -1, not text_seen and (kind == 0 or wrapper)
            open_elements.append((name, kind, wrapper))
        around = open_elements[-1][1] if open_elements else 0
    close()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block with the columns of ``LABELLED_BLOCKS`` but the last."""
    own = np.array([(b.text.count(" ") + 1, b.linked / len(b.text)) for b in blocks])
    beside = np.zeros((len(blocks) + 2, 2))
    beside[1:-1] = own
    return np.column_stack([[b.around for b in blocks], own, beside[:-2], beside[2:]])


def grown(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: nested (column, limit, tree up to the limit, tree above it), or a leaf's label.

    Splits by the least Gini impurity until leaves are pure.
    """
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, float(limit), grown(rows[low], labels[low]), grown(rows[~low], labels[~low])


def trained_tree(table: str = LABELLED_BLOCKS):
    """The decision tree learned from a table of labelled blocks."""
    values = np.array([line.split() for line in table.strip().splitlines()], dtype=float)
    return grown(values[:, :-1], values[:, -1])


def classified(rows: np.ndarray, tree) -> np.ndarray:
    """Whether the tree takes each row for main text."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, low, high = tree
    return np.where(rows[:, column] <= limit, classified(rows, low), classified(rows, high))


def main_text_of(html: Column) -> Column:
    """The main text of the string column ``html``, its blocks joined by spaces; empty if there is none."""
    tree = trained_tree()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for page in pages:
            blocks = text_blocks(page.as_py() or "")
            kept = classified(features(blocks), tree) if blocks else ()
            texts.append(" ".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep))
        return pa.array(texts, pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article on every page, without menus, adverts, footers, forms, comments and the like.

    Reads ``page_id``, ``url`` and ``html``.  Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars``.  A NULL or empty page, or one without main text, has an empty text.
    """
    found = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
