"""Finds the main text of web pages by the tag paths that carry it.

Text is collected per root-to-leaf tag path. A path's ratio grows with the text
and the punctuation of its blocks and not with their number, as prose stands in
few long blocks and menus in many short ones. The ratios are smoothed with those
of the container that the path lies in, so a heading or a short paragraph counts
with the article around it, and paths far below the best container are dropped.
Lists, tables and links then follow the nearest element that holds chosen prose.
Parts that a page itself marks as menus, adverts and the like never take part,
unless such a part, like a form around the whole page, holds most of the prose.
Every part of a page is read once, so broken markup costs no more than sound one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"  # comments, closed or not
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")
# Elements that never close, that stay inside a line of text, and that a page uses for other things than its article.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
              "small span strike strong sub sup time tt u var wbr br".split())
_ASIDE = set("nav footer aside head button select menu dialog object audio video canvas".split())
_ASIDE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion "
                   "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_READERS = {"comment", "comments", "disqus"}
_HEADERS = {"header", "masthead"}
# Opening one of these closes an open element of the named kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
# Elements that a page is divided into, as opposed to parts of a text such as lists.
_SECTIONS = set("html body div section article main form center td th".split())
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}
_DEEPEST = 512  # elements further down stand beside one another, as in browsers


@dataclass(slots=True, eq=False)
class _Mark:
    """An element whose kind or names speak against an article in it, and the prose it holds; the page is the first."""

    up: _Mark | None
    of_readers: bool = False
    titled: bool = False  # holds an article, a main part or a first heading
    direct: int = 0  # prose outside the marked elements in it
    in_article: int = 0  # what of that lies in an article or main part
    whole: int = 0
    kept: bool = False


@dataclass(slots=True, eq=False)
class _Section:
    """A part that a page is divided into, and the chosen prose it holds; an article is one part."""

    up: _Section | None
    kind: str
    direct: int = 0
    within: int = 0
    begun: bool = False
    home: _Section | None = None  # the nearest one, from itself outwards, that holds enough of its chosen prose directly


@dataclass(slots=True, eq=False)
class _Element:
    """An open element, with all that the elements around it hand down."""

    tag: str
    path: int
    section: _Section
    mark: _Mark
    hidden: bool = False
    linked: bool = False
    in_article: bool = False
    in_main: bool = False  # or in an article


class _Part(NamedTuple):
    text: str
    around: _Element


class _Block(NamedTuple):
    path: int
    section: _Section
    text: str
    linked: int  # length of the links


class _Page:
    """The blocks of a page, and the tag paths, sections and marked elements that they lie in."""

    def __init__(self, html: str) -> None:
        self.marks = [_Mark(None, kept=True)]
        self.sections = [_Section(None, "")]
        self.containers = [0]  # for every tag path the one whose ratio smooths its own: the article, or else its parent
        self._paths: dict[tuple[int, str], int] = {}
        self._stack = [_Element("", 0, self.sections[0], self.marks[0])]
        found = list(self._read(html))
        self._keep_wrappers([p for parts in found for p in parts])
        self.blocks = []
        for parts in found:
            own, block = [p for p in parts if p.around.mark.kept], parts[0].around
            if text := " ".join("".join(unescape(p.text) for p in own).split()):
                linked = sum(len(p.text) for p in own if p.around.linked)
                self.blocks.append(_Block(block.path, block.section, text, linked))

    def _read(self, html: str) -> Iterator[list[_Part]]:
        """The parts of every block outside elements that never hold an article."""
        parts: list[_Part] = []
        for token in _TOKEN.finditer(html):
            text, tag = token["text"], (token["tag"] or "").lower()
            if text or tag == "br":
                if not self._stack[-1].hidden:
                    parts.append(_Part(text or " ", self._stack[-1]))
            elif tag:
                if parts and tag not in _INLINE:
                    yield parts
                    parts = []
                if token["end"]:
                    self._close(tag)
                elif tag not in _VOID:
                    self._open(tag, token["more"])
        if parts:
            yield parts

    def _close(self, tag: str) -> None:
        for k in range(len(self._stack) - 1, 0, -1):
            if self._stack[k].tag == tag:
                del self._stack[k:]
                break
            if tag in _INLINE and self._stack[k].tag not in _INLINE:
                break

    def _open(self, tag: str, more: str) -> None:
        stack = self._stack
        if tag not in _INLINE:
            closes = _CLOSES.get(tag, {"p"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in closes:
                    del stack[k:]
                    break
                if stack[k].tag in _CONTAINERS:
                    break
        del stack[_DEEPEST:]
        up = stack[-1]
        path, section, mark = up.path, up.section, up.mark
        if tag not in _INLINE:
            path = self._path(up, tag)
            if tag in _SECTIONS and section.kind != "article":
                section = _Section(section, tag)
                self.sections.append(section)
        if tag in ("article", "main", "h1"):
            holder: _Mark | None = mark
            while holder and not holder.titled:
                holder.titled, holder = True, holder.up
        names = _names(more)
        if _is_marked(tag, names, up):
            mark = _Mark(mark, not _READERS.isdisjoint(names))
            self.marks.append(mark)
        stack.append(_Element(tag, path, section, mark, tag in _ASIDE or up.hidden and tag != "body", tag == "a" or up.linked,
                              tag == "article" or up.in_article, tag in ("article", "main") or up.in_main))

    def _path(self, up: _Element, tag: str) -> int:
        path = self._paths.setdefault((up.path, tag), len(self.containers))
        if path == len(self.containers):
            own = tag in ("html", "body", "article", "main")
            self.containers.append(self.containers[up.path] if up.in_main else path if own else up.path)
        return path

    def _keep_wrappers(self, parts: list[_Part]) -> None:
        """Keeps marked elements with most of the page's prose, unless the rest of the page looks more like its text.

        Beside other prose, such an element needs a title or an article in it,
        and readers' comments are never kept.
        """
        for text, around in parts:
            if not around.linked and (len(text) > 80 or _PUNCTUATION.search(text)):
                around.mark.direct += len(text)
                around.mark.in_article += len(text) * around.in_main
        for mark in reversed(self.marks):  # inner elements first
            mark.whole += mark.direct
            if mark.up:
                mark.up.whole += mark.whole
        page = self.marks[0]
        beside, in_article = page.direct, page.in_article
        for mark in self.marks[1:]:  # only elements around one another can each hold most of the prose
            if mark.up.kept and 2 * mark.whole > page.whole and mark.whole > 4 * in_article and (
                    not beside or mark.titled and not mark.of_readers):
                mark.kept = True
                beside += mark.direct
                in_article += mark.in_article


def _names(more: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {w for m in _NAMES.findall(more) for w in re.split(r"[^a-z0-9]+", m.lower())} if more else set()


def _is_marked(tag: str, names: set[str], up: _Element) -> bool:
    """Whether an element's kind or names speak against an article in it."""
    if tag in ("html", "body", "main") or tag == "article" and not up.in_article:
        return False
    headed = tag in _HEADERS or not _HEADERS.isdisjoint(names)
    return tag == "form" or not _ASIDE_NAMES.isdisjoint(names) or headed and not up.in_main


def main_text(html: str | None, threshold: float = 0.55) -> str:
    """The blocks of a page's main text, joined by line breaks; empty for a page without any."""
    page = _Page(html or "")
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text, linked in page.blocks:
        own = sums[path]
        own[0] += max(0, len(text) - linked)
        own[1] += len(_PUNCTUATION.findall(text))
        own[2] += 1
    ratio = {path: log1p(chars / n) + log1p(marks / n) for path, (chars, marks, n) in sums.items()}
    held: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
    for path, (chars, _, _) in sums.items():
        whole = held[page.containers[path]]
        whole[0] += chars * ratio[path]
        whole[1] += chars
    smooth = {c: total / max(chars, 1) for c, (total, chars) in held.items()}
    best = max(smooth.values(), default=0)
    chosen = {p for p in ratio if (ratio[p] + smooth[page.containers[p]]) / 2 >= threshold * best and best > 0}
    return "\n".join(b.text for b in _with_company(page, chosen))


def _with_company(page: _Page, chosen: set[int]) -> Iterator[_Block]:
    """The blocks of the chosen paths, and those in a section that directly holds a fifth or more of its chosen prose.

    Links before the prose of a section are its menu, unless it is an article.
    """
    prose = [b.path in chosen and len(b.text) - b.linked >= 40 and bool(_PUNCTUATION.search(b.text)) for b in page.blocks]
    for block, counts in zip(page.blocks, prose):
        block.section.direct += len(block.text) * counts
    for section in reversed(page.sections):  # inner ones first
        section.within += section.direct
        if section.up:
            section.up.within += section.within
    for section in page.sections:
        full = section.direct and 5 * section.direct >= section.within
        section.home = section if full else section.up and section.up.home
    for block, counts in zip(page.blocks, prose):
        block.section.begun |= counts
        home = block.section.home
        if block.path in chosen:
            yield block
        elif home:
            outside = home is not block.section and home.kind in ("", "html", "body")
            menu = 2 * block.linked > len(block.text) and (not home.begun or outside)
            if home.kind == "article" or not menu:
                yield block


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of every page, in place of ``html``; a column named ``text`` is replaced.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without main text, has an empty text.
    """
    plain = pages.drop("text") if html != "text" else pages

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            rest = [c for c in batch.schema.names if c != html]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), texts], [*rest, "text"])

    return plain.mapInArrow(extract, plain.drop(html).withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
