"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags. Words in places that usually hold content score above zero, words elsewhere and tags
that surround content score below. The weights are learned from pages that label their content themselves, with an
``article`` or ``main`` element. One linear scan finds the contiguous region with the highest sum. Scores only choose the
region: all text in it is kept, except that of menus, asides and other elements that never hold content, among them those
whose class, id or role names comments, adverts, notices or sidebars.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|([^<]+|<)", re.S | re.I)
_CLASS = re.compile(r"""\b(?:class|role)\s*=\s*["']?([a-z][\w-]*)""", re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
#: Elements that do not start a block of their own.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_LABELS = frozenset({"article", "main"})
#: Parts that are never content, also where they stand inside an article.
_ASIDE = frozenset("title nav aside footer button menu dialog".split())
#: What the names in ``class`` and ``id`` say of such parts, and the ``role`` of others.
_ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertisements advertising aside breadcrumb breadcrumbs comment comments "
                         "consent cookie cookies footer menu nav navbar navigation notice notices promo sidebar sponsored".split())
_ASIDE_ROLES = frozenset("alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Elements made for running text: their words count as content in places that no labelled page shows.
_PROSE = frozenset(["", *"p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()])

Token = tuple[str, str | None]


def _never_content(name: str, around: list[str]) -> bool:
    """Whether an element inside the blocks ``around`` holds no content.

    A form around the whole page does, and so does the header of an article; the header of the page does not.
    """
    if name == "form":
        return any(b.split(".")[0] in _LABELS for b in around)
    return name in _ASIDE or name == "header" and (not around or around[-1].split(".")[0] in ("html", "body"))


def _named_aside(attributes: str) -> bool:
    """Whether an element's names or role say that it holds comments, adverts, notices or the like."""
    for kind, value in _NAMES.findall(attributes):
        words, known = (value.strip("\"'").lower().split(), _ASIDE_ROLES) if kind.lower() == "role" else (_NAME_PART.findall(value), _ASIDE_NAMES)
        if any(w.lower() in known for w in words):
            return True
    return False


def tokens(html: str, with_named: bool = False) -> list[Token]:
    """Tags as (name, None) and texts as (place, text), where the place is the innermost open block element.

    Of elements that never hold content only the tags are left, unless their end tag is missing. An element that is only
    named like one stays if it holds the page's own ``article`` or ``main`` element, and in any case ``with_named``.
    """
    out: list[Token] = []
    open_blocks: list[str] = []
    begins: list[int] = []
    named: list[bool] = []
    for m in _TOKEN.finditer(html):
        closing, name, attributes, text = m.group(2, 3, 4, 5)
        if text is not None:
            out.append((open_blocks[-1] if open_blocks else "", text))
        elif name is not None:
            name = name.lower()
            if name in _INLINE:
                out.append(("<br>" if name == "br" else "<>", None))
                continue
            if closing:
                found = next((i for i in range(len(open_blocks) - 1, -1, -1) if open_blocks[i].split(".")[0] == name), None)
                if found is not None:
                    start = begins[found]
                    if _never_content(name, open_blocks[:found]) or named[found] and not any(t[1:-1] in _LABELS for t, x in out[start:] if x is None):
                        del out[start:]
                    del open_blocks[found:], begins[found:], named[found:]
                out.append((f"</{name}>", None))
            else:
                marked = _CLASS.search(attributes or "")
                if open_blocks and open_blocks[-1].split(".")[0] == name == "p":
                    del open_blocks[-1], begins[-1], named[-1]
                out.append((f"<{name}>", None))
                if name not in ("meta", "link", "hr", "input", "base", "col"):
                    open_blocks.append(f"{name}.{marked[1].lower()}" if marked else name)
                    begins.append(len(out))
                    named.append(bool(attributes) and name not in _LABELS and name not in ("html", "body") and not with_named and _named_aside(attributes))
    return out


def labelled_region(row: list[Token]) -> tuple[int, int] | None:
    """The tokens inside the page's own ``article`` or ``main`` element, or nothing if it has none or several."""
    starts = [i for i, (t, x) in enumerate(row) if x is None and t[1:-1] in _LABELS]
    if len(starts) != 1:
        return None
    name = row[starts[0]][0][1:-1]
    ends = (i for i in range(starts[0] + 1, len(row)) if row[i] == (f"</{name}>", None))
    return starts[0] + 1, next(ends, len(row))


def learn_weights(pages: list[str], smoothing: float = 0.5) -> dict[str, float]:
    """Log-odds of lying inside the labelled region for tags and for words by place.

    The tags of the label itself weigh as much as a page of words, so that no region reaches across them; other tags weigh
    little.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        row = tokens(page, with_named=True)
        region = labelled_region(row)
        if region:
            for i, (kind, text) in enumerate(row):
                count = len(text.split()) if text is not None else 1
                (inside if region[0] <= i < region[1] else outside)[kind] += count
    weights = {}
    for kind in {*inside, *outside}:
        odds = log((inside[kind] + smoothing) / (outside[kind] + smoothing))
        barrier = not inside[kind] and kind.strip("</>") in _LABELS
        weights[kind] = odds if kind[:1] != "<" else min(odds, 0.0) * (1000 if barrier else 0.1)
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the highest sum; the first of equal ones, empty if no score is above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def word_weight(place: str, weights: dict[str, float]) -> float:
    """The weight of a place, else of its element without the class, else 1 for elements of running text.

    Words in other unknown places weigh so little that only long texts outweigh the tags around them.
    """
    plain = place.split(".")[0]
    return weights.get(place, weights.get(plain, 1.0 if plain in _PROSE else 0.05))


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one per line, with references decoded and white space collapsed.

    If the region lies in the page's own ``article`` or ``main`` element, all of that element is taken.
    """
    row = tokens(html or "")
    start, end = best_region([weights.get(k, -0.1) if x is None else word_weight(k, weights) * len(x.split()) for k, x in row])
    own = labelled_region(row)
    if own and start < own[1] and own[0] < end:
        start, end = min(start, own[0]), max(end, own[1])
    blocks, parts = [], []
    for kind, text in row[start:end]:
        if text is not None:
            parts.append(text)
        elif kind == "<br>":
            parts.append(" ")
        elif kind != "<>":
            blocks.append("".join(parts))
            parts = []
    blocks.append("".join(parts))
    return "\n".join(b for b in (_SPACE.sub(" ", unescape(b)).strip() for b in blocks) if b)


def train_weights(pages: DataFrame, html: str = "html", rows: int = 300) -> dict[str, float]:
    """Learn from at most ``rows`` self-labelled pages, drawn by a hash of their markup, small pages first."""
    labelled = pages.where(F.col(html).rlike("(?i)<(article|main)\\b"))
    drawn = labelled.orderBy(F.octet_length(html) > 100_000, F.xxhash64(html)).limit(rows).select(html)
    # Collecting the drawn rows themselves would send as many from every partition.
    return learn_weights(drawn.agg(F.collect_list(html)).first()[0])


def extract_text(pages: DataFrame, weights: dict[str, float], html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page as column ``to`` (replacing a column of that name); null or empty pages have none."""
    return pages.withColumn(to, column_function(
        lambda column: pa.array([main_text(h, weights) for h in column.to_pylist()], pa.string()), "string", pages[html]))
