"""Main text of web pages by the maximum-scoring stretch of their markup.

A page is read as a sequence of words and tags.  Words score positive, tags
negative, and one linear scan finds the contiguous stretch with the highest
sum: the region dense in text.  How much a tag costs is learnt from the pages
whose authors marked the article themselves (``article`` or ``main``): a tag
that hardly occurs in articles is expensive to cross.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import ship_package

# A tag ends at the first ">" outside a quoted value. A quote that is never closed, or closed only inside
# a later tag, does not count, and a tag without an end takes the rest of the page, as in browsers.
# Each alternative keeps what it has read, so the time is linear in the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>]))?)*+)>?", re.DOTALL)
ARTICLE = {"article", "main"}
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
# Elements that hold something other than the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Those of them that some pages put around everything.
WRAPPERS = {"header", "form"}
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
# Other elements are told by their class, id or role: a whole name, such as
# "sidebar" or "site-footer", of which all parts say what or where it is.
# "has-sidebar" and "entry-header" name something else.
ASIDE_KIND = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|cookie\w*|consent|notice|popup|modal|comments?|disqus\w*|sidebar|menu|navigation|nav"
    r"|breadcrumbs?|share|social|related|newsletter|subscribe|footer|header")
ASIDE_PLACE = re.compile(
    r"site|global|main|primary|secondary|top|bottom|left|right|mobile|sticky|user|area|bar|block|box|buttons?|container|form|icons?|inner"
    r"|items?|links?|lists?|outer|overlay|posts?|articles?|section|signup|slot|stories|thread|unit|widgets?|wrap|wrapper|\d*")
COMMENTS = re.compile(r"comments?|disqus\w*")
# An element with more than this share of the page's words is no mere aside.
MOST_ASIDE = 2 / 3
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTENT = INLINE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "dl", "dt", "dd",
                    "table", "thead", "tbody", "tr", "td", "th", "figure", "figcaption", "hr", "section"}
VOID = {"br", "hr", "img", "wbr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track"}
KNOWN = CONTENT | ASIDE | ARTICLE | {"html", "head", "body", "div"}
# What crossing a tag that never occurs in an article costs, in words; an
# article's own start and end cost more.
TAG_COST = 4.0
EDGE_COST = 50.0


def aside_name(attributes: str) -> str:
    """What a class, id or role says of an element beside the article: "comments", "aside", or "" if it is none."""
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = re.split("[-_]+", name)
            kinds = [bool(ASIDE_KIND.fullmatch(part)) for part in parts]
            if any(kinds) and all(kind or ASIDE_PLACE.fullmatch(part) for kind, part in zip(kinds, parts)):
                return "comments" if any(map(COMMENTS.fullmatch, parts)) else "aside"
    return ""


def _markup(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tags as (name, closing, attributes, "") and texts as ("", False, "", text), without scripts and comments."""
    at = 0
    while True:
        m = MARKUP.search(html, at)
        if text := html[at:m.start() if m else len(html)]:
            yield "", False, "", text
        if not m:
            return
        at = m.end()
        if not m[2]:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        else:
            yield name, closing, m[3], ""


def page_parts(html: str) -> Iterator[tuple[str, str]]:
    """The page as (tag name, "") and ("", text) in order.

    Scripts, comments and elements beside the article are left out; such an
    element that is never closed ends where an article begins.  One that holds
    most of the page's words stays, after an ``aside`` tag that it costs to
    cross.  Readers' comments never stay, however long, even where each is
    marked as an article of its own.  The header of a marked article belongs
    to it.
    """
    markup = list(_markup(html))
    words = [0, *accumulate(len(text.split()) for *_, text in markup)]  # before each part
    ends = [len(markup)] * len(markup)  # where each element is closed
    opened: dict[str, list[int]] = defaultdict(list)
    articles = []
    for i, (name, closing, attributes, _) in enumerate(markup):
        if not closing:
            opened[name].append(i)
            if name in ARTICLE and aside_name(attributes) != "comments":
                articles.append(i)
        elif opened[name]:
            ends[opened[name].pop()] = i
    i, article_end = 0, 0
    while i < len(markup):
        name, closing, attributes, text = markup[i]
        yield name, text
        i += 1
        if not name or closing or name in VOID or name in {"html", "body"}:
            continue
        beside = aside_name(attributes)
        comments, end = beside == "comments", ends[i - 1]
        if name in ARTICLE and not comments:
            article_end = max(article_end, end)
            continue
        if name == "header" and i <= article_end or not (name in ASIDE or beside):
            continue
        article = bisect_left(articles, i)
        if name != "form" and article < len(articles) and articles[article] < end and not (comments and end < len(markup)):
            after = end = articles[article]
        else:
            after = end + 1
        if not comments and (name in WRAPPERS or name not in ASIDE) and words[end] - words[i] > MOST_ASIDE * words[-1]:
            yield "aside", ""
        else:
            i = after


def tag_counts(html: str) -> Counter:
    """How often each tag stands inside (True) and outside (False) a marked article."""
    parts = list(page_parts(html))
    marked = [i for i, (name, _) in enumerate(parts) if name in ARTICLE]
    if len(marked) < 2:
        return Counter()
    return Counter((name if name in KNOWN else "other", marked[0] < i < marked[-1]) for i, (name, _) in enumerate(parts) if name)


def tag_weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """The score of each tag: minus its cost, by its share outside articles.

    Tags that no marked page has are taken as content or not by their kind.
    """
    weights = {}
    for name in KNOWN | {"other"}:
        inside, outside = (counts.get((name, where), 0) + (where == (name in CONTENT)) for where in (True, False))
        weights[name] = -(EDGE_COST if name in ARTICLE else TAG_COST) * outside / (inside + outside)
    return weights


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the highest-scoring stretch, a line for each block.

    Tags inside an article that the page itself marks cost nothing.
    """
    parts = list(page_parts(html))
    mark = "article" if ("article", "") in parts else "main"
    inside = False
    best, best_span, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (name, text) in enumerate(parts):
        if name == mark:
            inside = not inside
        if not name:
            total += len(text.split())
        elif name == mark or not inside:
            total += weights.get(name, weights["other"])
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, best_span = total, (begin, i + 1)
    blocks, block = [], []
    for name, text in [*parts[slice(*best_span)], ("p", "")]:
        if not name:
            block.append(text)
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def learn_tag_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Tag weights from all pages that mark their article.

    Every task sums its pages' tags first, and only the names of known tags
    are counted, so a short table reaches the driver.
    """
    ship_package(pages.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for html in batch["html"]:
                total.update(tag_counts(html or ""))
        yield pd.DataFrame([(name, inside, n) for (name, inside), n in total.items()], columns=["tag", "inside", "n"])

    counted = pages.select(F.col(f"`{html_col}`").cast("string").alias("html")).mapInPandas(count, "tag string, inside boolean, n long")
    return tag_weights({(r.tag, r.inside): r.n for r in counted.groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()})


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None, html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """The pages with their main text instead of their markup.

    ``weights`` come from ``learn_tag_weights``; by default they are learnt
    from these pages.  All columns but ``html_col`` stay; a column named
    ``text_col`` is replaced.  A null or empty page, or one without words,
    has an empty text.  Every row gives one row.
    """
    weights = weights or learn_tag_weights(pages, html_col)
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", weights) for h in htmls], dtype=object)

    return pages.withColumn(text_col, extract(F.col(f"`{html_col}`").cast("string"))).drop(*({html_col} - {text_col}))
