"""Main text of web pages by tag-path ratios.

Text blocks of a page's article share their path of tags from the root, and on
that path blocks are long and punctuated; menus, link lists and footers have
paths with short, unpunctuated blocks. For each path, text length and
punctuation are summed and divided by its blocks, smoothed along the page and
multiplied; paths above a share of the page's mean are content. The element that
holds most of the content text is then taken whole, with its headings and captions
but without parts that their tag or class marks as something else. Elsewhere on
the page, blocks on paths that are content without smoothing are taken, and
elements made mostly of them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.tables import load

#: A comment, an element whose content is no text, a declaration, a tag, or text. Unclosed ones reach to the end.
PART = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^<>]*>
      | <(?P<close>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^<>]*)>
      | (?P<text>[^<]+|<)""", re.S | re.I | re.X)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")

EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that run within a line of text; all others begin a new block.
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
               "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
               "time", "tt", "u", "var", "wbr"}
#: Elements that end when another of their kind begins within the same parent.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
OUTSIDE_TAGS = {"head", "title", "nav", "header", "footer", "aside", "button", "menu", "dialog"}
#: Words in class, id or role that mark an element as something beside the article, if it doesn't hold most of the content.
OUTSIDE_LABELS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "recommended", "related", "reply", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
#: Labels of elements that can hold more text than the article they belong to.
COMMENT_LABELS = {"comment", "comments", "disqus", "reply", "replies"}
#: Labelled elements with more than this share of the content text lay out the page and stay; the second is for
#: comments and for elements beside an article tag.
LAYOUT_SHARE, BESIDE_SHARE = 0.5, 0.9
#: Elements that can hold a whole article.
HOLDERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
#: A path is content from this share of the page's mean score on; an element holds the article with this share of its text.
CONTENT_SHARE, HOLDER_SHARE = 0.2, 0.8


class Element:
    """An open tag with its place in the tree; ``outside`` if it or an ancestor doesn't belong to an article.

    An element whose labels say so, or a form, is outside only up to the share ``most`` of the content text.
    """

    __slots__ = ("tag", "parent", "path", "depth", "outside", "most")

    def __init__(self, tag: str, attributes: str, parent: Element | None, paths: dict[tuple[int, str], int]):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.path = paths.setdefault((parent.path if parent else -1, tag), len(paths))
        words = {w for m in LABELS.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        labelled = tag == "form" or (tag not in ("html", "body") and bool(words & OUTSIDE_LABELS))
        self.most = (BESIDE_SHARE if words & COMMENT_LABELS else LAYOUT_SHARE) if labelled else None
        self.outside = tag in OUTSIDE_TAGS or (parent is not None and parent.outside)


def text_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, parents first, and its text blocks in order, each with the element that holds it."""
    paths: dict[tuple[int, str], int] = {}
    at = Element("", "", None, paths)
    elements, blocks, pieces = [at], [], []
    still_open: Counter[str] = Counter()

    def end_block(holder: Element) -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append((holder, text))

    for m in PART.finditer(page):
        if (text := m["text"]) is not None:
            pieces.append(html.unescape(text) if "&" in text else text)
            continue
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE_TAGS:
            continue
        end_block(at)
        if tag in EMPTY_TAGS:
            continue
        ending = {tag} if m["close"] else SELF_ENDING.get(tag, set()) & {at.tag} or {"p"} & {at.tag}
        if any(still_open[t] for t in ending):
            while True:
                closed, at = at, at.parent
                still_open[closed.tag] -= 1
                if closed.tag in ending:
                    break
        if not m["close"]:
            at = Element(tag, m["attributes"], at, paths)
            still_open[tag] += 1
            elements.append(at)
    end_block(at)
    return elements, blocks


def path_scores(blocks: list[tuple[Element, str]]) -> tuple[dict[int, float], dict[int, float]]:
    """For each path, the fused ratios of text and punctuation to blocks: smoothed along the page, and its own."""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for e, text in blocks:
        total = sums[e.path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = [(sums[e.path][0] / sums[e.path][2], sums[e.path][1] / sums[e.path][2]) for e, _ in blocks]
    padded = [ratios[0], *ratios, ratios[-1]]
    fused: dict[int, float] = defaultdict(float)
    for (e, _), before, own, after in zip(blocks, padded, padded[1:], padded[2:], strict=False):
        length, points = ((a + 2 * b + c) / 4 for a, b, c in zip(before, own, after, strict=True))
        fused[e.path] += length * (points + 0.1) / sums[e.path][2]
    return fused, {path: length / n * (points / n + 0.1) for path, (length, points, n) in sums.items()}


def content_paths(blocks: list[tuple[Element, str]]) -> tuple[set[int], set[int]]:
    """The paths whose score reaches a share of the page's mean, and those that do so without their neighbours."""
    scores, own = path_scores(blocks)
    least = CONTENT_SHARE * sum(scores[e.path] * len(t) for e, t in blocks) / sum(len(t) for _, t in blocks)
    content = {path for path, score in scores.items() if score >= least}
    return content, {path for path in content if own[path] >= least}


def leave_out_labelled(elements: list[Element], blocks: list[tuple[Element, str]]) -> None:
    """Put labelled elements outside, inner ones first, unless they hold most of the content text that is left."""
    (content, _), held = content_paths(blocks), dict.fromkeys(elements, 0)
    for e, text in blocks:
        held[e] += len(text) if e.path in content else 0
    left = sum(held.values())
    with_article: set[Element] = set()  # articles, what they hold and what holds them
    for e in elements:
        if e.tag == "article" or (e.parent and e.parent in with_article):
            with_article.add(e)
    tagged = bool(with_article)
    for e in reversed(elements):
        if e in with_article and e.parent:
            with_article.add(e.parent)
        beside = tagged and e not in with_article
        if e.most is not None and held[e] <= (BESIDE_SHARE if beside else e.most) * left:
            e.outside = True
            left -= held[e]
        elif e.parent:
            held[e.parent] += held[e]
    for e in elements:
        e.outside = e.outside or (e.parent is not None and e.parent.outside)


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by one space; empty if there is none."""
    elements, found = text_blocks(page or "")
    blocks = [b for b in found if not b[0].outside]
    if blocks and any(e.most is not None for e in elements):
        leave_out_labelled(elements, blocks)
        blocks = [b for b in blocks if not b[0].outside]
    if not blocks:
        return ""
    content, alone = content_paths(blocks)
    held, sure, size = (dict.fromkeys(elements, 0) for _ in range(3))
    for e, text in blocks:
        held[e] += len(text) if e.path in content else 0
        sure[e] += len(text) if e.path in alone else 0
        size[e] += len(text)
    enough = HOLDER_SHARE * sum(held.values())
    for e in reversed(elements):
        if e.parent:
            for sums in (held, sure, size):
                sums[e.parent] += sums[e]
    holder = max((e for e in elements if held[e] >= enough and (e.tag in HOLDERS or not e.parent)), key=lambda e: e.depth)
    at = holder
    while at and at.tag != "article":
        at = at.parent
    top = at or holder
    around, at = set(), top.parent
    while at:
        around.add(at)
        at = at.parent
    inside = {top}
    for e in elements:
        if e.parent in inside or (e not in around and sure[e] and sure[e] >= HOLDER_SHARE * size[e]):
            inside.add(e)
    return " ".join(t for e, t in blocks if e in inside or e.path in alone)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space within a block becomes one
    space. Null and empty pages, and pages without text outside menus and the
    like, give an empty text. Other columns are not read.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            texts = [main_text(page.as_py()) for page in b.column("html")]
            yield pa.record_batch([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(batches, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
