"""The article text of web pages, selected by tag-path ratios.

A page is cut into text blocks, each with its path of block-level tags from the
root.  Article paragraphs share few paths that hold long, punctuated text; menus,
adverts and links share paths with short text.  For every path, the mean text
length and the mean punctuation count of its blocks are computed, smoothed over
neighbouring blocks and multiplied; paths above a threshold that follows their
spread are content (Wu et al., "Web News Extraction via Path Ratios", 2013).
The element that holds the selected blocks gives the text, so short paragraphs
and headings between them stay.  Article tags only mark its borders: where most
of the selected text is in articles, those with a selected block give the text.
Paths that mostly hold link text, such as link lists inside an article, are left out.

Names of elements are a weaker signal.  One that only says "sidebar" or "ad-box"
marks another part of the page, unless that part holds nearly all of the selected
text.  One that says more, such as "has-sidebar" or "share-price", only halves the
scores inside, and the text stays if these still pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nextword.llm.tables import read_table, text_rows

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>[^>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*+)*+)>|<[/!?a-zA-Z][^>]*+>?", re.S
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile(r"/h[1-6]$")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

#: Tags that format text inside a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that are never part of an article.
BOILERPLATE = frozenset("nav header footer aside form button select menu dialog svg object".split())
#: Words in class, id or role that name other parts of a page.
PART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar widget nav navbar navigation menu breadcrumb "
    "breadcrumbs cookie cookies consent notice alert popup modal overlay newsletter subscribe share sharing social related recommended "
    "footer header masthead copyright toolbar pagination pager login signup search complementary contentinfo".split()
)
#: Words that only say what kind of box an element is.
BOX_NAMES = frozenset("area bar block bottom box button buttons container icon icons inner item items left link links list outer panel posts right section site slot top unit wrap wrapper".split())
COMMENT_NAMES = frozenset("comment comments commentlist reply replies discussion disqus respond".split())
#: A start tag of the first kind ends an open element of the second kind.
_ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Block:
    path: str
    element: int
    text: str
    article: int  # element of the outermost article around it, or -1
    linked: int  # characters of link text
    part: int  # element of the outermost part around it that is named as something else, or -1
    doubt: bool  # whether a name around it hints at something else


def named_parts(attrs: str) -> tuple[bool, bool, bool]:
    """Whether the names in an element's attributes say that it is another part of the page, that it is reader comments, or hint at either."""
    part = comment = hint = False
    for match in _NAMES.finditer(attrs):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = {w.lower() for w in _NAME_WORD.findall(name)}
            if words & PART_NAMES or words & COMMENT_NAMES:
                only = words <= PART_NAMES | COMMENT_NAMES | BOX_NAMES
                comment |= only and bool(words & COMMENT_NAMES)
                part |= only
                hint |= not only
    return part, comment, hint


def text_blocks(html: str, trusted: frozenset[int] = frozenset()) -> tuple[list[Block], list[int]]:
    """The page's text blocks outside boilerplate, in order, and the parent of every element.

    Names of ``trusted`` elements are passed over.
    """
    parents, stack, opened = [-1], [("", 0, "", False, -1, -1, False)], {}  # stack: tag, element, path, never content, article, part, doubt
    blocks: list[Block] = []
    parts: list[str] = []
    at = link = linked = 0  # link: depth of the open link, or 0

    def add(part: str) -> None:
        nonlocal linked
        parts.append(part)
        linked += len(part.strip()) if link else 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        _, element, path, never, article, part, doubt = stack[-1]
        if text and not never:
            blocks.append(Block(path, element, text, article, linked, part, doubt))
        linked = 0

    def pop() -> str:
        nonlocal link
        tag = stack.pop()[0]
        opened[tag] -= 1
        link = link if link <= len(stack) else 0
        return tag

    while token := _TOKEN.search(html, at):
        add(html[at : token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag, ends = token["tag"].lower(), bool(token["end"])
        if tag == "br":
            parts.append(" ")
        elif tag in RAW and not ends:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag in INLINE:
            if tag == "a":
                link = len(stack) if not ends and "href" in token["attrs"].lower() else 0
        elif ends:
            close_block()
            if opened.get(tag):
                while pop() != tag:
                    pass
        else:
            close_block()
            if opened.get("p") and stack[-1][0] == "p":
                pop()
            while stack[-1][0] in _ENDS.get(tag, ()):
                pop()
            if tag in VOID:
                continue
            _, parent, path, never, article, part, doubt = stack[-1]
            element = len(parents)
            if tag in ("article", "main"):
                article = element if article < 0 and part < 0 else article
            elif tag in BOILERPLATE:
                never = True
            if tag not in ("html", "body", "main") and element not in trusted and not never:
                is_part, is_comment, hint = named_parts(token["attrs"])
                never |= is_comment
                part = element if is_part and part < 0 and tag != "article" else part
                doubt |= hint
            parents.append(parent)
            opened[tag] = opened.get(tag, 0) + 1
            stack.append((tag, element, f"{path}/{tag}" if len(stack) < 64 else path, never, article, part, doubt))
    add(html[at:])
    close_block()
    return blocks, parents


def path_scores(blocks: list[Block]) -> np.ndarray:
    """For every block, the smoothed product of its path's text and punctuation ratios."""
    _, path = np.unique([b.path for b in blocks], return_inverse=True)
    nodes = np.bincount(path)
    length = np.bincount(path, [len(b.text) for b in blocks]) / nodes
    marks = np.bincount(path, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / nodes
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = lambda x: np.convolve(np.pad(x[path], 1, mode="edge"), kernel, "valid")
    return smooth(length) * (smooth(marks) + 0.1)


def link_paths(blocks: list[Block]) -> np.ndarray:
    """For every block, whether its path holds mostly link text; headings may be links."""
    _, path = np.unique([b.path for b in blocks], return_inverse=True)
    mostly = 2 * np.bincount(path, [b.linked for b in blocks]) > np.bincount(path, [len(b.text) for b in blocks])
    return mostly[path] & np.array([_HEADING.search(b.path) is None for b in blocks])


def content_blocks(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which blocks the scores select, which ones are links, and which ones go because of a name.

    Where most selected text has a doubtful name, the name belongs to the page's layout and says nothing.
    """
    scores, links = path_scores(blocks), link_paths(blocks)
    if links.all():
        links[:] = False
    scores[links] = 0
    least = min(scores.std(), scores.max())
    content = (scores >= least) & ~links
    doubt, length = np.array([b.doubt for b in blocks]), np.array([len(b.text) for b in blocks]) * content
    if 2 * length[doubt].sum() <= length.sum():
        doubt &= scores < 2 * least
        return content & ~doubt, links, doubt
    return content, links, doubt & False


def misnamed_part(blocks: list[Block]) -> int:
    """The element of a part that is named as something else but holds nearly all selected text; 0 if there is none."""
    parts = np.array([b.part for b in blocks])
    if not (parts > 0).any():
        return 0
    content = content_blocks(blocks)[0]
    part, number = np.unique(parts[content & (parts > 0)], return_counts=True)
    length = np.array([len(b.text) for b in blocks]) * content
    for p in part[number >= 3].tolist():
        if 4 * length[parts == p].sum() > 3 * length.sum():
            return p
    return 0


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none.

    Character references are decoded, white space inside a block becomes one
    space.  Null and empty pages give an empty text; a text without tags is one
    block.
    """
    blocks, parents = text_blocks(html or "")
    trusted: set[int] = set()
    while part := misnamed_part(blocks):
        trusted.add(part)
        blocks, parents = text_blocks(html, frozenset(trusted))
    blocks = [b for b in blocks if b.part < 0]
    if not blocks:
        return ""
    content, links, doubtful = content_blocks(blocks)
    blocks, content, links = [b for b, gone in zip(blocks, doubtful) if not gone], content[~doubtful], links[~doubtful]
    article, length = np.array([b.article for b in blocks]), np.array([len(b.text) for b in blocks])
    articles = set(article[content & (article >= 0)].tolist())
    if 2 * length[content & (article >= 0)].sum() >= length[content].sum():
        return "\n".join(b.text for b, link in zip(blocks, links) if b.article in articles and not link)
    content &= article < 0
    # The deepest element that holds every selected block, and the headings beside a single one.
    inside = np.zeros(len(parents), dtype=np.int64)
    for block, chosen in zip(blocks, content):
        inside[block.element] += chosen
    for element in range(len(parents) - 1, 0, -1):
        inside[parents[element]] += inside[element]
    holder = int(np.flatnonzero(inside == content.sum())[-1])
    if holder not in parents:
        holder = max(0, parents[holder])
    held = np.zeros(len(parents), dtype=bool)
    held[holder] = True
    for element in range(holder + 1, len(parents)):
        held[element] = held[parents[element]]
    return "\n".join(b.text for b, link in zip(blocks, links) if held[b.element] and not link and (b.article < 0 or b.article in articles))


def extract_main_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """``id_cols, text`` for every page; pages are independent of each other and never shuffled."""
    plain = pages.select(*id_cols, html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (htmls,) = next(text_rows(iter([batch]), html_col))
            yield pa.record_batch({c: batch.column(c) for c in id_cols} | {"text": pa.array([main_text(h) for h in htmls], pa.string())})

    ids = ", ".join(f"`{c}` {plain.schema[c].dataType.simpleString()}" for c in id_cols)
    return plain.mapInArrow(run, f"{ids}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr("page_id", "url", "text", "bigint(length(text)) as n_chars")
