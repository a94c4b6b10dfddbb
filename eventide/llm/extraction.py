"""Main text of web pages, from the container that most pages of a host agree on.

Each page names the innermost element that holds nearly all of its text outside
menus, adverts and the like, with the headings and paragraphs beside it. Pages of a host share a layout, so they vote on
that element's path of tags and classes, and the winning path is read from
every page. This keeps pages with little text of their own from being misread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import per_text, stored

# Elements that start and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that may hold an article.
_CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
# Elements that never hold article text.
_SKIPPED = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
# Words in a class, id or role that mark what is no article text either.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Inside an article, titles and bylines carry these words too.
_PAGE_PARTS = re.compile(r"(?:^|[\s_-])(?:banner|header|masthead|menu|notice)(?=$|[\s_-])", re.IGNORECASE)
# Elements that a page's head may hold; any other one ends it, as its end tag may be left out.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Part of a page's text that its container must hold.
ENOUGH = 0.8


def _is_marked(value: str, tag: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element holds no article text.

    A heading or paragraph of an article needs to be named so and nothing else.
    """
    if in_article and tag in _TEXTS:
        return bool(value.split()) and all(_MARKS.fullmatch(word) for word in value.split())
    return bool(_MARKS.search(_PAGE_PARTS.sub(" ", value) if in_article else value))


class _Blocks(HTMLParser):
    """Collects ``(path, text, title)`` of each block of text in page order; unclosed tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, skipped
        self.blocks: list[tuple[str, str, bool]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][1], text, self.open[-1][0] == "h1"))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in _IN_HEAD:
            self.open.pop()
        if tag in _BLOCKS:
            self.flush()
            if self.open[-1][0] == "p" or tag == self.open[-1][0] in ("li", "td", "tr", "dt", "dd"):
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID or tag not in _BLOCKS and tag not in _SKIPPED:
            return
        _, path, skipped = self.open[-1]
        marks = {name: value or "" for name, value in attrs if name in ("class", "id", "role")}
        in_article = "article" in path
        skipped = (
            skipped
            or tag in _SKIPPED
            or tag == "header" and not in_article
            or tag not in ("html", "body", "article", "main") and any(_is_marked(value, tag, in_article) for value in marks.values())
        )
        if tag in _CONTAINERS:
            classes = "".join(f".{c}" for c in sorted(re.sub(r"\d+", "#", marks.get("class", "")).split()))
            path = f"{path}>{tag}{classes}"
        self.open.append((tag, path, skipped))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def text_blocks(html: str) -> list[tuple[str, str, bool]]:
    """Blocks of text outside skipped elements, with the path of the container of each and whether it is an ``h1``."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def _is_in(at: str, path: str) -> bool:
    return f"{at}>".startswith(f"{path}>")


def _widened(path: str, blocks: list[tuple[str, str, bool]]) -> str:
    """The outermost container around ``path`` that adds text, but none of other containers unless they hold a title."""
    widest = inner = path
    while ">" in inner and inner.split(">")[-1].split(".")[0] not in ("article", "main"):
        outer = inner.rpartition(">")[0]
        added = [(at, title) for at, _, title in blocks if _is_in(at, outer) and not _is_in(at, inner)]
        beside = lambda at: ">".join(at.split(">")[: outer.count(">") + 2])
        titled = {beside(at) for at, title in added if title} | {outer}
        if any(beside(at) not in titled for at, _ in added):
            break
        widest, inner = outer if added else widest, outer
    return widest


def main_container(blocks: list[tuple[str, str, bool]]) -> str | None:
    """Path of the innermost container that holds ``ENOUGH`` of the text, widened by what belongs to it.

    An article or main part is neither divided nor widened.
    """
    sizes: dict[str, int] = {}
    for path, text, _ in blocks:
        parts = path.split(">")
        for depth in range(1, len(parts) + 1):
            inside = ">".join(parts[:depth])
            sizes[inside] = sizes.get(inside, 0) + len(text)
            if parts[depth - 1].split(".")[0] in ("article", "main"):
                break
    total = sum(len(text) for _, text, _ in blocks)
    large = [path for path, size in sizes.items() if size >= ENOUGH * total]
    innermost = max(large, key=lambda path: path.count(">"), default=None)
    return innermost and _widened(innermost, blocks)


def _container_of(html: bytes) -> str | None:
    return main_container(text_blocks(html.decode("utf-8", "replace")))


def _text_in(html: str | None, path: str | None) -> str:
    blocks = text_blocks(html or "")
    inside = [text for at, text, _ in blocks if path is not None and _is_in(at, path)]
    if not inside:
        own = main_container(blocks)
        inside = [text for at, text, _ in blocks if own is not None and _is_in(at, own)]
    return "\n\n".join(inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``page_id``, ``url`` and ``html``, which is left out.

    Blocks are joined by an empty line; white space in a block becomes one
    space. Pages without the host's winning container use their own best one.
    Pages without a host in their url vote together. Null and empty pages give
    an empty text; repeated rows are read one by one; ties between paths go to
    the first in order.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), "^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    votes = pages.select(host.alias("host"), per_text(lambda: _container_of, "string")(F.col("html")).alias("path"))
    votes = votes.groupBy("host", "path").count().where("path is not null")
    winners = votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias("path"))

    @F.arrow_udf("string")
    def text_in(html: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, paths in html:
            yield pa.array([_text_in(t.as_py(), p.as_py()) for t, p in zip(texts, paths)], pa.string())

    winners = stored(winners.withColumnRenamed("host", "of"), "container-paths")
    return pages.join(winners, host == F.col("of"), "left").select("page_id", "url", text_in("html", "path").alias("text"))
