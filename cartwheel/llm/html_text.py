"""Main text of web pages as the best-scoring run of words and tags.

Words score positive and tags mostly negative.  The weights are log odds learned
from labelled pages: pages whose own markup (``article`` or ``main``) shows where the
content is.  One linear scan finds the contiguous run with the highest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import start

# About this many pages, chosen by a hash of their text, teach the weights.
LABELLED_PAGES = 5000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    # Never given back once matched, so that a page cut off inside a tag takes no longer than another.
    r"|<(/?[a-zA-Z][^\s/><]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|[^<]++|<", re.S | re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Inline tags do not end a block of text.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
# Tags that articles and navigation share: where only navigation has them, that says little about a list in an article.
_SHARED = _INLINE | {"dd", "dl", "dt", "li", "ol", "ul"}
_CONTAINERS = set("article aside body dialog div fieldset figure footer form header html main menu nav section table ul ol select button head title".split())
# Elements that never hold content, and words in a class, id or role that say so.
_CHROME_TAGS = set("aside button dialog fieldset footer form head menu nav select title".split())
_CHROME_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary contentinfo cookie cookies consent footer masthead "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar signup social sponsored "
    "sponsor subscribe toolbar widget".split())
_COMMENT_WORDS = set("comment comments disqus replies respond".split())
# ``with-sidebar`` or ``has-nav`` says what stands beside an element, not what it is.
_BESIDE = set("has is no with without".split())
_NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _named_as(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role names navigation, adverts and the like, and whether it names reader comments."""
    chrome = comments = False
    for found in _NAMED.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split("[_-]+", name)
            if parts[0] not in _BESIDE:
                chrome |= not _CHROME_WORDS.isdisjoint(parts) or name == "site-header"
                comments |= not _COMMENT_WORDS.isdisjoint(parts)
    return chrome, comments


def _words_inside(found: list[re.Match]) -> tuple[dict[int, int], int]:
    """Words between each container's tags, by the place of its opening tag, and those of the page."""
    inside, open_tags, words = {}, [], 0
    for i, match in enumerate(found):
        if match[2] is None:
            if match[1] is None and not match[0].startswith(("<!", "<?")):
                words += len(match[0].split())
            continue
        name = match[2].lower()
        if name in _CONTAINERS and not match[3].endswith("/"):
            open_tags.append((name, i, words))
        elif name[1:] in _CONTAINERS and any(n == name[1:] for n, _, _ in open_tags):
            closed = None
            while closed != name[1:]:
                closed, at, before = open_tags.pop()
                inside[at] = words - before
    return inside | {at: words - before for _, at, before in open_tags}, words


def segments(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Yield (kind, text, labelled, hidden) for each tag and text of a page.

    kind is a tag name, ``word`` for text, or ``chrome`` for text in navigation, forms,
    adverts and the like; labelled is True inside ``article`` or ``main``, and hidden
    for such text and the tags around and inside it.  An element that holds most of the
    page's words is not hidden for its name, unless that says that they are comments.
    """
    open_tags: list[tuple[str, bool]] = []
    found = list(_TOKEN.finditer(page))
    words_inside, words = _words_inside(found)
    for i, match in enumerate(found):
        tag, attributes = match[2], match[3]
        inside = any(name in ("article", "main") for name, _ in open_tags)
        chrome = any(c for _, c in open_tags)
        if tag is None:
            if match[1] is None and not match[0].startswith(("<!", "<?")):
                yield "chrome" if chrome else "word", match[0], inside, chrome
            continue
        name = tag.lower()
        if name.startswith("/"):
            if name[1:] in _CONTAINERS and any(n == name[1:] for n, _ in open_tags):
                while open_tags.pop()[0] != name[1:]:
                    pass
            inside = any(n in ("article", "main") for n, _ in open_tags)
        elif name in _CONTAINERS and not attributes.endswith("/"):
            surrounding, comments = _named_as(attributes)
            hidden = name not in ("html", "body", "article", "main") and (
                comments or surrounding and 2 * words_inside[i] <= words)
            open_tags.append((name, name in _CHROME_TAGS or hidden or (name == "header" and not inside)))
        yield name, "", inside, chrome or any(c for _, c in open_tags)


def learned_weights(pages: DataFrame, html_column: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight of a word and of each tag, from at most about ``most`` pages with labelled content."""
    labelled = pages.select(F.col(html_column).alias("html")).where(F.col("html").rlike("(?i)<(article|main)\\b"))
    share = min(1.0, most / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for page in frame["html"]:
                for kind, text, inside, _ in segments(page):
                    if kind in ("word", "chrome") or kind.strip("/") in _INLINE | _CONTAINERS | _VOID | {"p", "li", "h1", "h2", "h3"}:
                        counts[kind, inside] += len(text.split()) if text else kind not in ("word", "chrome")
        yield pd.DataFrame([(k, i, n) for (k, i), n in counts.items()], columns=["kind", "inside", "n"])

    rows = chosen.mapInPandas(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r["kind"], r["inside"]): r["n"] for r in rows}
    total = {side: 1 + sum(n for (_, i), n in counts.items() if i is side) for side in (True, False)}
    # Tags stay within these limits: a list or link inside an article must not cut it in two.
    weights = {kind: min(0.5, max(-0.5 if kind.strip("/") in _SHARED else -3.0, math.log((counts.get((kind, True), 0) + 1) / total[True])
                                  - math.log((counts.get((kind, False), 0) + 1) / total[False]))) for kind, _ in counts}
    return weights | {"word": 1.0, "chrome": -1.0}


def main_text(page: str, weights: dict[str, float]) -> str:
    """Blocks of the best run, one per line, without the navigation and adverts inside it."""
    found = list(segments(page))
    best, begin, end, total, since = 0.0, 0, 0, 0.0, 0
    for i, (kind, text, labelled, hidden) in enumerate(found):
        if labelled and hidden:
            continue  # an advert inside an article is left out below and must not cut it in two
        total += weights.get(kind, -0.5) * (len(text.split()) if kind in ("word", "chrome") else 1)
        if total <= 0:
            total, since = 0.0, i + 1
        elif total > best:
            best, begin, end = total, since, i + 1
    blocks, block = [], []
    for kind, text, _, _ in found[begin:end]:
        if kind == "word":
            block.append(text)
        elif kind in ("br", "img"):
            block.append(" ")
        elif kind != "chrome" and kind.strip("/") not in _INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(b for b in clean if b)


def extracted(pages: DataFrame, html_column: str = "html", text_column: str = "text",
              weights: dict[str, float] | None = None) -> DataFrame:
    """Add the main text of each page; it is empty for NULL and empty pages and pages without content.

    Other columns stay; a column named ``text_column`` is replaced.  ``weights`` are
    learned from the pages themselves unless given.
    """
    start(pages.sparkSession)
    weights = weights or learned_weights(pages, html_column)

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights) if page else "")

    return pages.withColumn(text_column, text(F.col(html_column).cast("string")))
