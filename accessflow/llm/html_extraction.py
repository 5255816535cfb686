"""Main text of web pages from the containers that the pages of a host agree on.

Every page scores its containers by the share of text they hold.  Scores are
added up per host and path, where a path is made of tags and classes without
numbers.  Each page is then read again at the winning path of its host, or at
its own best container if it has no such path.  Where headings or paragraphs
stand beside that container, the one around them all is read.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored

# Elements whose text is never part of the article.
DROPPED = frozenset(
    "head title nav menu header footer aside form button select textarea script style noscript template iframe "
    "object svg canvas dialog".split()
)
# Classes, ids and roles that mark such elements too: by what their text is,
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising sponsored comment comments disqus replies cookie cookies "
    "consent".split()
)
# or by their place on the page.  These, and forms, may also be wrapped around
# the article, so they stay if they hold most of the page's text.
PLACE_NAMES = frozenset(
    "banner promo nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget notice "
    "notices popup modal newsletter subscribe share sharing social related recommended pagination".split()
)
# Words that such a name may be joined with, as in "comments-area".
BOX_WORDS = frozenset("area bar box buttons container links list main section site wrapper".split())
# Elements that no name drops.
NEVER_BY_NAME = frozenset("html body main article".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr th caption figure figcaption "
    "address details summary hr hgroup fieldset".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# How likely a container is the article, by tag or by a word in its class or id.
ARTICLE_TAGS = {"article": 1.0, "main": 0.9, "body": 0.5, "html": 0.4}
ARTICLE_NAMES = frozenset("article content entry main post story text body".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements inside one another, as browsers limit them; deeper ones follow each other.
MOST_DEPTH = 512

# As in browsers, quotes count only after an equals sign, and a tag without an
# end runs to the end of the page.  So what was read is never read again.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea|title|noscript|iframe)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


# What becomes of an element's text.  The header of an article keeps its headings.
_KEPT, _BUT_HEADINGS, _DROPPED = range(3)


@dataclass
class Container:
    parent: int
    path: str
    weight: float
    blocks: list[int] = field(default_factory=list)
    prose: bool = False  # has headings or paragraphs outside the containers within it


def _marks(names: list[str]) -> tuple[bool, bool]:
    """Whether a name tells that the text is dropped, and whether one tells a place beside the article.

    A name counts as a whole: "with-sidebar" and "comments-open" don't mark anything.
    """
    by_text = by_place = False
    for name in names:
        words = set(re.findall(r"[a-z]+", name))
        if words - BOX_WORDS and words <= DROPPED_NAMES | PLACE_NAMES | BOX_WORDS:
            by_text |= bool(words & DROPPED_NAMES)
            by_place |= not words & DROPPED_NAMES
    return by_text, by_place


@lru_cache(maxsize=1024)
def _describe(tag: str, attributes: str) -> tuple[str, bool, bool, float]:
    """Step of a path, whether the element is dropped, or only if it is small, and its weight as a container."""
    found: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTE.findall(attributes):
        found.setdefault(name.lower(), a or b or c)
    classes = re.sub(r"\d+", "", found.get("class", "")).lower().split()
    names = [*classes, *found.get("id", "").lower().split(), *found.get("role", "").lower().split()]
    by_text, by_place = _marks(names) if names and tag not in NEVER_BY_NAME else (False, False)
    dropped = tag in DROPPED - {"form"} or "hidden" in found or by_text
    words = set(re.split(r"[^a-z]+", " ".join(names)))
    weight = ARTICLE_TAGS.get(tag, 0.85 if words & ARTICLE_NAMES else 0.7)
    return ".".join([tag, *sorted(set(classes))]), dropped, by_place or tag == "form", weight


def read_page(page: str) -> tuple[list[Container], list[str]]:
    """Containers in page order, and the text blocks that are not dropped.

    Character references are decoded, and white space inside a block becomes
    one space.  An unclosed paragraph ends where the next block begins.
    """
    containers, blocks, large = _read(page, frozenset())
    return _read(page, large)[:2] if large else (containers, blocks)


def _read(page: str, kept: frozenset[int]) -> tuple[list[Container], list[str], frozenset[int]]:
    """Containers and blocks, and where elements start that were dropped for their place but hold most of the text.

    Elements that start at a place in ``kept`` are not dropped for theirs.
    """
    containers = [Container(-1, "", 0.0)]
    blocks: list[str] = []
    # Tag, innermost container, dropped, in a heading or paragraph of that container.
    stack: list[tuple[str, int, int, bool]] = [("", 0, _KEPT, False)]
    is_open: Counter[str] = Counter()
    # One text for all containers of a path, which can be long.
    paths: dict[str, str] = {}
    parts: list[str] = []
    # Text so far, without what is dropped at any size; and by depth, where an
    # element dropped for its place starts and the text before it.
    seen, sure = 0, 0
    placed: dict[int, tuple[int, int]] = {}
    sizes: dict[int, int] = {}

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, inner, _, prose = stack[-1]
            containers[inner].blocks.append(len(blocks))
            containers[inner].prose |= prose
            blocks.append(text)

    def read_text(text: str) -> None:
        nonlocal seen
        if not stack[-1][2]:
            parts.append(text)
        if not sure:
            seen += len(text.strip())

    def close(depth: int) -> None:
        nonlocal sure
        while placed and next(reversed(placed)) >= depth:
            start, before = placed.popitem()[1]
            sizes[start] = seen - before
        if sure >= depth:
            sure = 0
        is_open.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    at = 0
    for found in _MARKUP.finditer(page):
        read_text(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        if tag in BLOCKS or tag in DROPPED:
            end_block()
        if found[2]:
            if not is_open[tag]:
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
        elif tag != "hr":
            if tag in BLOCKS:
                # A block ends an open paragraph, with what was left open inside it.
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in BLOCKS), 0)
                if stack[depth][0] == "p":
                    close(depth)
            if len(stack) > MOST_DEPTH:
                close(MOST_DEPTH)
            _, inner, dropped, prose = stack[-1]
            step, drops, beside, weight = _describe(tag, found[4])
            if drops:
                sure = sure or len(stack)
            elif beside and not sure and found.start() not in kept:
                placed[len(stack)] = found.start(), seen
                drops = True
            if drops:
                own = tag == "header" and is_open["article"] and not dropped
                dropped = _BUT_HEADINGS if own else _DROPPED
            elif dropped == _BUT_HEADINGS and tag in HEADINGS:
                dropped = _KEPT
            if tag in CONTAINERS and not dropped:
                path = f"{containers[inner].path}>{step}"
                containers.append(Container(inner, paths.setdefault(path, path), weight))
                inner, prose = len(containers) - 1, False
            is_open[tag] += 1
            stack.append((tag, inner, dropped, prose or tag == "p" or tag in HEADINGS))
    read_text(page[at:])
    end_block()
    close(1)
    return containers, blocks, frozenset(start for start, size in sizes.items() if 2 * size > seen)


def inside(containers: list[Container], path: str) -> list[int]:
    """Blocks, in page order, of all containers with a path and of those within them.

    A container around them that has headings or paragraphs of its own is taken whole.
    """
    holds = [c.path == path for c in containers]
    for i in range(len(containers) - 1, 0, -1):
        holds[containers[i].parent] |= holds[i]
    chosen = [False] * len(containers)
    for i, c in enumerate(containers):
        chosen[i] = c.path == path or (holds[i] and c.prose) or (i > 0 and chosen[c.parent])
    return sorted(b for c, use in zip(containers, chosen) if use for b in c.blocks)


def score_paths(containers: list[Container], blocks: list[str]) -> dict[str, float]:
    """For each path: its share of the page's text, by how likely its tag and class are an article's."""
    size = [sum(len(blocks[b]) for b in c.blocks) for c in containers]
    for i in range(len(containers) - 1, 0, -1):
        size[containers[i].parent] += size[i]
    scores: dict[str, float] = {}
    for c, n in zip(containers[1:], size[1:]):
        if n:
            depth = 1 + 0.01 * min(20, c.path.count(">"))
            scores[c.path] = scores.get(c.path, 0.0) + c.weight * depth * n / size[0]
    return scores


def page_text(page: str | None, path: str | None) -> str:
    """Text of a page at ``path``, else at its best container, else of the whole page."""
    containers, blocks = read_page(page or "")
    chosen = inside(containers, path) if path else []
    if not chosen:
        scores = score_paths(containers, blocks)
        chosen = inside(containers, max(scores, key=lambda p: (scores[p], p), default=""))
    return "\n\n".join(blocks[b] for b in chosen)


def path_scores(page: Column) -> Column:
    """Scores of each page's container paths as a map."""

    @F.arrow_udf("map<string, double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            rows = [list(score_paths(*read_page(_decoded(p))).items()) for p in pages]
            yield pa.array(rows, pa.map_(pa.string(), pa.float64()))

    return score(page.cast("binary"))


def _decoded(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    Null, empty and text-free pages have an empty text.  Pages without a url
    vote among themselves.  Every row counts, repeated ones too; other
    columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", _HOST, 1), F.lit("")))
    votes = pages.select(host.alias("host"), F.explode(path_scores(F.col("html"))).alias("path", "score"))
    winners = (
        votes.groupBy("host", "path")
        .agg(F.sum("score").alias("score"))
        .groupBy(F.col("host").alias("of_host"))
        .agg(F.max_by("path", F.struct(F.round("score", 6), "path")).alias("path"))
    )
    # Written first: its size decides whether the pages have to be moved for the join.
    winners = stored(winners, "html_extraction")

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages, paths in batches:
            yield pa.array([page_text(_decoded(p), q.as_py()) for p, q in zip(pages, paths)], pa.string())

    text = read.asNondeterministic()(F.col("html").cast("binary"), F.col("path"))
    found = pages.select("page_id", "url", "html", host.alias("host")).join(
        winners, F.col("host") == F.col("of_host"), "left"
    )
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
