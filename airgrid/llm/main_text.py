"""Main text of web pages by tag-path ratios.

Every text block of a page has a path of tags from the root. Blocks on the same
path are alike, so text length and punctuation are added up by path: a path with
long, punctuated blocks holds prose. A path's score is smoothed with the best
of its article, so that a headline counts with the paragraphs it stands over. On
pages without an article element, the nearest element around the prose and its
headline stands for it. Other paths are smoothed with those beside them.
Paths that reach a share of the page's best score are the content. Parts that
pages mark as something else, such as menus, adverts or comments, never score.
A name or a form only marks a part, though: around the page's main text it is a
wrapper, and its mark is dropped.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airgrid.sources.tables import read_table

THRESHOLD = 0.25
# Share of a page's prose that its text's element holds; the rest may be stray lines, such as a legal notice.
PROSE_SHARE = 0.9

# Drawings end at their own slash, at their end tag or, if that is missing, where the page's text goes on.
DRAWING = (r"<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?:/>|>.*?(?:</svg\s*>|\Z|(?=</?(?:p|div|span|h[1-6]|[uod]l|li|d[dt]|table|t[rdh]|"
           r"section|article|main|header|footer|nav|aside|figure|blockquote|form|button|body|html)\b)))")
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|" + DRAWING +
    r"|<(script|style|noscript|template|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)([^<>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*+)*+)>|<[!?][^<>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"\w")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
# A new one of these ends an open one of the same list or row.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
                "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
HEADLINES = {"h1", "h2"}
PAGE = {"", "html", "body"}
CONTAINERS = PAGE | {"section", "div", "form"}
SCOPES = set("html body article main section div ul ol dl table tbody thead blockquote nav aside header footer form".split())

OTHER_PARTS = set("head nav footer aside button select dialog menu object".split())
# Parts with much text of their own, which can be longer than the article.
TEXT_NAMES = set("ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice alert popup "
                 "modal newsletter subscribe related comment comments respond reply replies disqus".split())
OTHER_NAMES = TEXT_NAMES | set("banner menu nav navbar navigation breadcrumb breadcrumbs sidebar footer share social login "
                               "search pagination".split())
# Names that are also words of articles, such as `market-share`; within one they set only short or linked text apart.
TOPIC_NAMES = set("menu share social search".split())
SHORT_TEXT = 80
HEADERS = {"header", "masthead"}
# Names such as `has-sidebar` tell what stands beside or in an element, not what it is.
BESIDE = re.compile(r"(?<![a-z])(?:has|no|with|without)[_-]+[a-z]+")


class Element(NamedTuple):
    tag: str
    path: int
    other: bool
    mark: int
    article: int


class Mark(NamedTuple):
    """A part that its name or a form sets apart, within the part `outer`."""
    outer: int
    has_own_text: bool
    may_be_topic: bool


class Block(NamedTuple):
    path: int
    group: int
    text: str
    element: int
    is_link: bool


def _opened(tag: str, attributes: str, parent: Element, paths: dict[tuple[int, str], int], marks: list[Mark]) -> Element:
    """The element a start tag opens below `parent`; `other` marks parts that are never the article's text.

    `paths` numbers tag paths by the parent's number and the tag; `marks` gets the parts set apart by name."""
    values = (BESIDE.sub(" ", (m[1] or m[2] or m[3] or "").lower()) for m in NAMES.finditer(attributes))
    names = {w for value in values for w in re.split(r"[\s_-]+", value)}
    path = paths.setdefault((parent.path, tag), len(paths) + 1)
    article = parent.article or path * (tag in ("article", "main"))
    other = parent.other or tag in OTHER_PARTS or (tag == "header" and not article)
    mark = parent.mark
    if tag not in ("html", "body", "article", "main") and (
            tag == "form" or names & OTHER_NAMES or (not article and names & HEADERS)):
        topic = bool(article) and tag != "form" and not names & (OTHER_NAMES - TOPIC_NAMES)
        marks.append(Mark(mark, bool(names & TEXT_NAMES), topic))
        mark = len(marks) - 1
    return Element(tag, path, other, mark, article)


def _set_apart(marks: list[Mark], blocks: list[tuple[int, Block]], articles: set[int]) -> list[bool]:
    """For each mark, whether its part is not the article's text; mark 0 is the page itself.

    `blocks` come with their marks; `articles` are the marks that article elements stand in. An article outside all
    marks is the page's own, and all marks hold. Else a part around an article, or with most of the page's prose, is a
    wrapper. Comments and other parts with text of their own are so only if no other prose is left. Within an article, a
    name that may be its topic does not set sentences apart."""
    apart = [False] + [True] * (len(marks) - 1)
    prose, holds = [0] * len(marks), [i in articles for i in range(len(marks))]
    for mark, block in blocks:
        prose[mark] += len(block.text) * bool(PUNCTUATION.search(block.text))
    free, whole, body = prose[0], list(prose), list(prose)
    for i in range(len(marks) - 1, 0, -1):
        whole[marks[i].outer] += whole[i]
        if not marks[i].has_own_text:
            body[marks[i].outer] += body[i]
            holds[marks[i].outer] |= holds[i]
    found = 0 in articles
    for i, mark in enumerate(marks):
        if not found and apart[i] and not apart[mark.outer] and not mark.has_own_text and (
                body[i] >= free if holds[i] else 2 * body[i] > body[0]):
            apart[i], free, found = False, free + prose[i], i in articles
    for i, mark in enumerate(marks):
        if not found and not free and apart[i] and not apart[mark.outer] and (
                holds[i] or 2 * whole[i] > whole[0]):
            apart[i], free, found = False, free + prose[i], i in articles
    told = {mark for mark, block in blocks
            if len(block.text) > SHORT_TEXT and PUNCTUATION.search(block.text) and not block.is_link}
    for i, mark in enumerate(marks):
        if mark.may_be_topic and i in told and not apart[mark.outer]:
            apart[i] = False
    return apart


def _inside(top: int, outer: list[int]) -> list[bool]:
    """For each element, whether it is `top` or below it."""
    inside = [i == top for i in range(len(outer))]
    for i in range(top + 1, len(outer)):
        inside[i] = inside[outer[i]]
    return inside


def _around_prose(blocks: list[Block], outer: list[int], tags: list[str]) -> list[Block]:
    """`blocks` of a page without an article element, with those that belong to its prose in a group of their own.

    These are all in the nearest element around the prose, the last headline before it, and what stands in the nearest
    element around both. `outer` and `tags` have each element's parent and tag, parents first."""
    prose = [0] * len(outer)
    for b in blocks:
        prose[b.element] += len(b.text) * bool(PUNCTUATION.search(b.text)) * (tags[b.element] not in HEADLINES)
    for i in range(len(outer) - 1, 0, -1):
        prose[outer[i]] += prose[i]
    if not prose[0]:
        return blocks
    top = 0
    for i in range(1, len(outer)):
        if outer[i] == top and prose[i] >= PROSE_SHARE * prose[0]:
            top = i
    while tags[top] not in CONTAINERS:
        top = outer[top]
    near = _inside(top, outer)
    around, headline = near, None
    if not any(near[b.element] and tags[b.element] == "h1" for b in blocks):
        first = next(i for i, b in enumerate(blocks) if near[b.element])
        headline = next((b for b in reversed(blocks[:first]) if tags[b.element] in HEADLINES), None)
    if headline:
        above, at = {0}, headline.element
        while at:
            above.add(at)
            at = outer[at]
        common = top
        while common not in above:
            common = outer[common]
        if tags[common] not in PAGE:
            around = _inside(common, outer)
    # Lines that are nothing but links are menus, unless they stand in the text itself.
    with_links = tags[top] not in PAGE
    return [b._replace(group=-1) if b is headline or (near[b.element] and with_links) or (
        around[b.element] and not b.is_link) else b for b in blocks]


def text_blocks(page: str) -> list[Block]:
    """Blocks of text that may belong to the article, with their tag paths and the group each path is smoothed in."""
    root = Element("", 0, False, 0, 0)
    paths: dict[tuple[int, str], int] = {}
    marks, articles = [Mark(0, False, False)], set()
    stack, blocks, parts, at = [root], [], [], 0
    # Parents and tags of all elements, and the numbers of the open ones.
    outer, tags, numbers = [0], [""], [0]
    in_link = has_plain_text = False

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not stack[-1].other:
            parent = stack[-2].path if len(stack) > 1 else 0
            blocks.append((stack[-1].mark, Block(stack[-1].path, stack[-1].article or parent, text, numbers[-1], not has_plain_text)))

    for mark in MARKUP.finditer(page):
        parts.append(page[at:mark.start()])
        has_plain_text = has_plain_text or (not in_link and bool(WORD.search(parts[-1])))
        at = mark.end()
        closing, tag = mark[2], (mark[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            parts.append(" " * (tag == "br"))
            in_link = not closing if tag == "a" else in_link
            continue
        finish()
        in_link = has_plain_text = False
        if closing:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if open_at:
                del stack[open_at:], numbers[open_at:]
            continue
        ended = SELF_CLOSING.get(tag, {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ended:
                del stack[i:], numbers[i:]
            elif stack[i].tag in SCOPES:
                break
        if tag not in VOID:
            stack.append(_opened(tag, mark[4], stack[-1], paths, marks))
            outer.append(numbers[-1])
            tags.append(tag)
            numbers.append(len(tags) - 1)
            if tag in ("article", "main") and not stack[-1].other:
                articles.add(stack[-1].mark)
    parts.append(page[at:])
    has_plain_text = has_plain_text or not in_link
    finish()
    apart = _set_apart(marks, blocks, articles)
    kept = [block for mark, block in blocks if not apart[mark]]
    return kept if any(not apart[i] for i in articles) else _around_prose(kept, outer, tags)


def main_text(page: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = text_blocks(page)
    length, marks, number = defaultdict(int), defaultdict(int), defaultdict(int)
    best = defaultdict(float)
    for b in blocks:
        length[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        number[b.path] += 1
    # Long blocks and many marks both speak for prose; the logarithm keeps one huge block from ruling out all others.
    score = {p: math.log1p(length[p] / number[p]) * (1 + math.log1p(marks[p] / number[p])) for p in length}
    for b in blocks:
        best[b.group] = max(best[b.group], score[b.path])
    smooth = [(score[b.path] + best[b.group]) / 2 for b in blocks]
    least = THRESHOLD * max(smooth, default=0)
    return "\n\n".join(b.text for b, s in zip(blocks, smooth, strict=True) if s >= least)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            texts = [main_text(page.as_py() or "") for page in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages` (`page_id`, `url`, `html`).

    A page that is null or has no article gets an empty text. Repeated rows stay;
    other columns are ignored; an empty table gives no rows."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of the folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
