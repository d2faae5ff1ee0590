"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags negative: little for tags
that are common inside articles, much for those common around them. One scan finds the
contiguous region with the highest sum, inside the page's ``article`` elements if it has any. Whole elements
count: the region grows to the article it touches or, without one, over the blocks of text beside it. Elements that hold no article text by their name,
class or role (menus, adverts, forms, comments and so on) score negative as a whole and
are left out of the region's text.

The weights come from pages that label their own text with an ``article`` element.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.folds import in_sample
from tessera.llm.frames import read_corpus

# Labelled pages to learn from, at most about this many.
SAMPLE_PAGES = 5_000
WORD_WEIGHT = 1.0
LEAST_PENALTY, MOST_PENALTY, UNSEEN_PENALTY = 0.02, 6.0, 1.0

# Elements that stand inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
BOILERPLATE = frozenset(
    "head nav footer aside form button select textarea input dialog menu noscript template svg iframe object canvas".split()
)
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
# Words in a class or id that mark such elements.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup login sidebar widget related recommended recommendations "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toc footer masthead topbar share sharing social "
    "comment comments commentlist disqus replies respond search hidden".split()
)
# A class of this form says what is near an element or what it is about, not what it is.
_ABOUT = re.compile(r"(?<!\S)(?:has|no|not|with|without|category|tag)[-_]\S*", re.IGNORECASE)
# Whole classes and ids that mark such elements inside an article, where its own words may be any.
ARTICLE_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper "
    "sponsored sponsored-content sponsored-links promo promo-box cookie-banner cookie-consent cookie-notice popup modal "
    "newsletter newsletter-box newsletter-form newsletter-signup subscribe subscribe-box subscribe-form signup signup-form "
    "sidebar widget widget-area related related-articles related-content related-links related-news related-posts related-stories "
    "recommendations recommended-articles recommended-posts recommended-stories nav navbar navigation nav-links post-navigation "
    "breadcrumb breadcrumbs pagination pager toc footer masthead topbar share share-bar share-buttons share-links sharing sharedaddy "
    "social-bar social-buttons social-icons social-links social-media social-share comments comment-area comment-form comment-list "
    "comment-respond comment-section comments-area comments-list comments-section commentlist disqus disqus-thread replies".split()
)
_COMMENT = re.compile(r"(?:div-|user-)?comment(?:-(?:\d+|body|entry|item))?")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Page headers; inside an article these hold its title.
HEADER_NAMES = frozenset({"header"})
LANDMARKS = frozenset({"article", "main"})
# Tags before which a paragraph ends without an end tag.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header hgroup hr "
    "li main menu nav ol p pre search section summary table ul".split()
)
# Other elements that end before a tag without an end tag, and those that shield them from it.
_ITEMS = (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("table",))
ENDED_BY = {tag: pair for pair in _ITEMS for tag in pair[0]} | {"tr": (("tr",), ("table",))}
PARAGRAPH_SHIELDS = ("td", "th", "caption", "button", "object")
# Blocks that belong to the text beside them.
TEXT_BLOCKS = HEADINGS | frozenset("p ul ol dl blockquote pre table figure details".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_ITEM = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/)?(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_MARK = re.compile(r"(?<![\w-])(class|id|role|style|aria-hidden)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_JOINT = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Item:
    """A tag, or the text before the next tag if ``tag`` is empty."""

    tag: str
    closes: bool = False
    text: str = ""
    rest: str = ""
    off: bool = False
    linked: bool = False


def read_items(page: str) -> list[Item]:
    """Tags and texts of a page in order; scripts, styles and comments are left out."""
    items, at = [], 0
    for m in _ITEM.finditer(page):
        if m.start() > at:
            items.append(Item("", text=page[at : m.start()]))
        at = m.end()
        if m["name"]:
            items.append(Item(m["name"].lower(), bool(m["close"]), rest=m["rest"]))
    if at < len(page):
        tail = page[at:]
        cut = re.search(r"<[/!a-z][^>]*\Z", tail, re.IGNORECASE)  # a tag that the end of the page cuts off
        items.append(Item("", text=tail[: cut.start()] if cut else tail))
    return items


def whole_names(value: str) -> list[str]:
    """The classes or ids of an attribute in one spelling: ``commentList`` and ``comment_list`` are ``comment-list``."""
    return [_NAME_JOINT.sub("-", name).lower() for name in value.split()]


def is_comment(item: Item) -> bool:
    """Whether a class or id says that an element is one reader's comment."""
    marks = ("".join(values) for name, *values in _MARK.findall(item.rest) if name.lower() in ("class", "id"))
    return any(_COMMENT.fullmatch(name) for value in marks for name in whole_names(value))


def is_boilerplate(item: Item, in_article: bool, whole: bool) -> bool:
    """Whether an opening tag starts an element without article text.

    With ``whole``, for elements in or around an article, only whole classes and ids count, otherwise any word in them.
    An article is left out only if it is a comment.
    """
    if item.tag in BOILERPLATE or item.tag in HEADER_NAMES and not in_article:
        return True
    if item.tag in ("html", "body", "main") or not item.rest:
        return False
    if item.tag == "article":
        return is_comment(item)
    if re.search(r"\bhidden\b(?!\s*=)", re.sub(r"\"[^\"]*\"|'[^']*'", '""', item.rest)):
        return True
    for name, *values in _MARK.findall(item.rest):
        name, value = name.lower(), "".join(values)
        if name == "style":
            found = bool(_INVISIBLE.search(value))
        elif name == "aria-hidden":
            found = value.lower() == "true"
        elif name == "role":
            found = value.lower() in BOILERPLATE_ROLES
        elif name == "id" and item.tag in HEADINGS:
            found = False  # made from the words of the heading
        elif whole:
            found = not ARTICLE_BOILERPLATE_NAMES.isdisjoint(whole_names(value))
        else:
            parts = {p.lower() for p in _NAME_PART.findall(_ABOUT.sub("", value))}
            found = not parts.isdisjoint(BOILERPLATE_NAMES) or not in_article and not parts.isdisjoint(HEADER_NAMES)
        if found:
            return True
    return whole and item.tag not in INLINE and is_comment(item)  # inline ones are comments in program code


def element_ends(items: list[Item]) -> dict[int, int]:
    """The last item of each element by the place of its opening tag.

    Paragraphs, list items and table cells may lack an end tag and end before the next tag that cannot be in them. Other
    elements without one end with the element around them. No end tag but its own or that of the page ends an article.
    """
    ends: dict[int, int] = {}
    opened: list[int] = []
    levels: dict[str, list[int]] = {"": []}  # levels of open elements by tag; under "" those of all that are not inline

    def innermost(*tags: str) -> int:
        return max((levels[tag][-1] for tag in tags if levels.get(tag)), default=-1)

    def end_from(level: int, last: int) -> None:
        while len(opened) > level:
            i = opened.pop()
            ends[i] = last
            levels[items[i].tag].pop()
            if items[i].tag not in INLINE:
                levels[""].pop()

    for i, item in enumerate(items):
        tag = item.tag
        if not tag:
            continue
        if item.closes:
            level = innermost(tag)
            shields = () if tag in ("html", "body", *LANDMARKS) else ("",) if tag in INLINE else tuple(LANDMARKS)
            if level > innermost(*shields):
                end_from(level + 1, i - 1)
                end_from(level, i)
            continue
        if tag in BLOCKS and (level := innermost("p")) > innermost(*PARAGRAPH_SHIELDS):
            end_from(level, i - 1)
        if tag in ENDED_BY:
            ended, shields = ENDED_BY[tag]
            if (level := innermost(*ended)) > innermost(*shields, *LANDMARKS):
                end_from(level, i - 1)
        if tag not in EMPTY:
            levels.setdefault(tag, []).append(len(opened))
            if tag not in INLINE:
                levels[""].append(len(opened))
            opened.append(i)
    return ends


def mark_boilerplate(items: list[Item]) -> dict[int, int]:
    """Set ``off`` for everything inside elements without article text.

    An element that is never closed reaches to the next article or main element at most.
    Returns the last item of each element by the place of its opening tag.
    """
    ends = element_ends(items)
    articles = [i for i, item in enumerate(items) if item.tag == "article" and not item.closes and not is_comment(item)]
    texts = articles or [i for i, item in enumerate(items) if item.tag == "main" and not item.closes]
    i, article_end, landmark_end = 0, -1, -1
    while i < len(items):
        item = items[i]
        if not item.tag or item.closes or item.tag in EMPTY:
            i += 1
            continue
        end = ends.get(i, len(items) - 1)
        around = bisect(texts, end) > bisect(texts, i)
        if not is_boilerplate(item, i <= landmark_end, i <= article_end or around):
            if item.tag in LANDMARKS:
                landmark_end = max(landmark_end, end)
                if item.tag == "article" or not articles:
                    article_end = max(article_end, end)
            i += 1
            continue
        if not (items[end].closes and items[end].tag == item.tag):
            end = next((k - 1 for k in range(i + 1, end + 1) if items[k].tag in LANDMARKS), end)
        for k in range(i, end + 1):
            items[k].off = True
        i = end + 1
    return ends


def keep_to_articles(items: list[Item], ends: dict[int, int]) -> None:
    """Set ``off`` outside the articles that have words; on a page without any, mark the words of links.

    Links are common in menus, but an article may well consist of them.
    """
    inside: set[int] = set()
    for i, item in enumerate(items):
        if item.tag == "article" and not item.closes and not item.off and i not in inside:
            span = range(i, ends.get(i, len(items) - 1) + 1)
            if any(items[k].text.strip() and not items[k].off for k in span):
                inside.update(span)
    for i, item in enumerate(items):
        if inside:
            item.off = item.off or i not in inside
        elif item.tag == "a" and not item.closes:
            for k in range(i, ends.get(i, i) + 1):
                items[k].linked = True


def _parts(items: list[Item], ends: dict[int, int], first: int, last: int) -> list[tuple[int, int]]:
    """The elements and texts from ``first`` to ``last`` that lie side by side."""
    parts = []
    while first <= last:
        end = max(first, min(last, ends.get(first, first)))
        parts.append((first, end))
        first = end + 1
    return parts


def _is_text(items: list[Item], part: tuple[int, int]) -> bool:
    """Whether an element beside a region of text goes on with it, or is left out anyway."""
    held = items[part[0] : part[1] + 1]
    if held[0].off:
        return True
    if held[0].tag and held[0].tag not in TEXT_BLOCKS | INLINE | EMPTY:
        return False
    linked = sum(len(item.text.split()) for item in held if item.linked)
    return 2 * linked <= sum(len(item.text.split()) for item in held)


def widen(items: list[Item], ends: dict[int, int], region: tuple[int, int]) -> tuple[int, int]:
    """The article or main element around a region; without one, the region and the blocks of text beside it.

    So a short title, list or last line behind a few tags is not lost.
    """
    start, end = region
    holder = -1
    for i in range(start, -1, -1):
        if not items[i].tag or items[i].closes or ends.get(i, -1) < end - 1:
            continue
        if items[i].tag in LANDMARKS and not items[i].off:
            return i, ends[i] + 1
        if holder < 0 and items[i].tag not in TEXT_BLOCKS | INLINE | set(ENDED_BY):
            holder = i
    parts = _parts(items, ends, holder + 1, ends.get(holder, len(items) - 1))
    first = next(n for n, part in enumerate(parts) if part[1] >= start)
    last = next(n for n, part in enumerate(parts) if part[1] >= end - 1)
    while first and _is_text(items, parts[first - 1]):
        first -= 1
    while last + 1 < len(parts) and _is_text(items, parts[last + 1]):
        last += 1
    return parts[first][0], parts[last][1] + 1


@dataclass(frozen=True)
class TagWeights:
    """What each tag takes from the score of a region."""

    penalties: dict[str, float] = field(default_factory=dict)

    def score(self, item: Item) -> float:
        if item.tag:
            return -self.penalties.get(item.tag, UNSEEN_PENALTY)
        return (-WORD_WEIGHT if item.off or item.linked else WORD_WEIGHT) * len(item.text.split())


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous part with the highest sum; the first and longest of equals."""
    best, region, held, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if held < 0:
            held, start = 0.0, i
        held += score
        if held > best or held == best and region[0] == start and region[1]:
            best, region = held, (start, i + 1)
    return region


def extract_text(page: str | None, weights: TagWeights) -> str:
    """Main text of a page: blocks in page order joined by one space; empty if there is none."""
    items = read_items(page or "")
    ends = mark_boilerplate(items)
    keep_to_articles(items, ends)
    region = best_region([weights.score(item) for item in items])
    if region == (0, 0):
        return ""
    start, end = widen(items, ends, region)
    parts = []
    for item in items[start:end]:
        if item.tag:
            parts.append("" if item.tag in INLINE else " ")
        elif not item.off:
            parts.append(html.unescape(item.text))
    return " ".join("".join(parts).split())


def learn_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> TagWeights:
    """Weights from pages with an ``article`` element: how much commoner a tag is around it than in it.

    Tags of elements without article text do not count, since their words weigh against them already: lists
    are common in menus and belong to articles all the same.

    Learns from about ``sample_pages`` pages at most, chosen by a hash. Without labelled pages, all tags
    weigh the same.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside: Counter[str] = Counter()
        around: Counter[str] = Counter()
        for batch in batches:
            for page in batch["html"]:
                items = read_items(page)
                mark_boilerplate(items)
                marks = [i for i, item in enumerate(items) if item.tag == "article"]
                for i, item in enumerate(items):
                    if marks and item.tag and item.tag != "article" and not item.off:
                        (inside if marks[0] < i < marks[-1] or i > marks[0] == marks[-1] else around)[item.tag] += 1
        tags = sorted({*inside, *around})
        if tags:
            yield pd.DataFrame({"tag": tags, "inside": [inside[t] for t in tags], "around": [around[t] for t in tags]})

    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").contains("<article"))
    share = min(1.0, sample_pages / max(1, pages.count()))
    sample = labelled.where(in_sample(share, F.lit(3), "html"))
    found = (
        sample.mapInPandas(count, "tag string, inside long, around long")
        .groupBy("tag")
        .agg(F.sum("inside").alias("inside"), F.sum("around").alias("around"))
        .collect()
    )
    if not found:
        return TagWeights()
    inside, around = sum(r.inside for r in found) + len(found), sum(r.around for r in found) + len(found)
    return TagWeights(
        {
            r.tag: min(MOST_PENALTY, max(LEAST_PENALTY, 1 + math.log((r.around + 1) / around * inside / (r.inside + 1))))
            for r in found
        }
        | {"article": LEAST_PENALTY}
    )


def extract_main_text(pages: DataFrame, weights: TagWeights, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text of each; a column of that name is replaced.

    Null pages and pages without article text have an empty text. Rows are judged one by one.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def main_text(texts: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page, sent.value) for page in texts], dtype=object)

    return pages.withColumn("text", main_text(html_col))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_corpus(spark, sf_dir, "pages")
    found = extract_main_text(pages, learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
