"""Main text of web pages by a vote on each host's content path.

Each page names the smallest container that holds most of its own text, widened to the article,
headings and paragraphs around it, as a path of tags and classes without numbers. The pages of a
host vote with the length of that text, and every page is then read again at the winning path. A
page without such a path uses its own choice.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside, stored
from martlet.llm.hosts import url_host

# Comments, declarations, elements whose content is not markup, and tags. As in browsers, quotes
# count only after an equals sign, and what a page's end cuts off is still markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|noscript|template|svg)\b.*?"
    r"(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                   re.IGNORECASE)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; every other tag ends the block before it.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q
    ruby rt rp s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that hold paragraphs and may be voted for.
CONTAINERS = frozenset("article body center div main section table tbody td tr".split())
# An element on the left ends when one on the right, inside it, would begin.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements, and whole names in class, id or role, that mark what is not the main text. A name that
# merely contains one may describe the article itself, as in "has-sidebar".
SKIPPED = frozenset("head nav footer aside button select menu dialog object".split())
SKIPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup
    promo related replies share sharing sidebar skip social sponsor sponsored subscribe
    toolbar widget""".split())
# These are skipped too, unless they hold most of the page's text, as a form around it all does.
WRAPPERS = frozenset("form search".split())
# Page headers are left out; a heading inside the article stays.
HEADERS = frozenset("header masthead topbar".split())
# Share of a page's text that its content container holds.
MOST = 0.8


@dataclass
class Element:
    tag: str
    label: str                # the tag with its classes
    parent: Element | None
    skipped: bool
    article: Element | None   # the outermost article or main element around it, or itself
    container: Element | None  # the container around it, or itself
    on_path: bool             # whether its labels from the root are those of the wanted path
    depth: int
    start: int                # its first block
    end: int = 0              # the block after its last
    loose: bool = False       # has headings, paragraphs or bare text in no smaller container


def _open(tag: str, attributes: str, parent: Element, wanted: list[str], start: int
          ) -> tuple[Element, bool]:
    """The element that a tag begins, and whether it is a wrapper, skipped unless it is large."""
    names: list[str] = []
    label = tag
    for kind, *values in NAMES.findall(attributes):
        value = "".join(values).lower()
        names += value.split()
        if kind.lower() == "class" and (general := re.sub(r"\d+", "", value).split()):
            label += "." + ".".join(sorted(general))
    marked = (tag in SKIPPED or not SKIPPED_NAMES.isdisjoint(names)
              or not parent.article and (tag in HEADERS or not HEADERS.isdisjoint(names)))
    wraps = tag in WRAPPERS or not WRAPPERS.isdisjoint(names)
    if tag == "body":  # body classes describe the page, not a part of it
        marked = wraps = False
    depth = parent.depth + 1
    on_path = parent.on_path and depth <= len(wanted) and wanted[depth - 1] == label
    element = Element(tag, label, parent, parent.skipped or marked or wraps and tag in INLINE,
                      parent.article, parent.container, on_path, depth, start)
    if not parent.article and tag in ("article", "main"):
        element.article = element
    if tag in CONTAINERS:
        element.container = element
    return element, wraps


def page_blocks(html: str, path: str | None = None) -> tuple[list[str], list[Element]]:
    """Text blocks of a page in order, and its containers.

    The blocks of an element stand in a row, so it keeps the first and last only. Skipped blocks
    are empty. With a ``path``, the elements on it are marked.
    """
    wanted = path.split("/")[1:] if path else []
    root = Element("", "", None, False, None, None, True, 0, 0)
    root.container = root
    stack, open_tags = [root], Counter()
    blocks: list[str] = []
    parts: list[str] = []
    containers, wrappers = [root], []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            container = stack[-1].container
            if container is stack[-1] or any(e.tag in PARAGRAPHS for e in stack[-3:]):
                container.loose = True
            blocks.append(text)

    def close_from(depth: int) -> None:
        for element in stack[depth:]:
            element.end = len(blocks)
            open_tags[element.tag] -= 1
        del stack[depth:]

    def close(tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                close_from(depth)
                return
            if stack[depth].tag in within:
                return

    position = 0
    for match in MARKUP.finditer(html):
        if match.start() > position and not stack[-1].skipped:
            parts.append(unescape(html[position:match.start()]))
        position = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if match[2]:
            close({tag}, frozenset() if tag not in INLINE else CONTAINERS | PARAGRAPHS)
            continue
        if tag not in INLINE:
            close(PARAGRAPHS, CONTAINERS)
        if tag in ITEMS:
            close(ITEMS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag not in VOID:
            element, wraps = _open(tag, match[4], stack[-1], wanted, len(blocks))
            stack.append(element)
            open_tags[tag] += 1
            if tag in CONTAINERS:
                containers.append(element)
            if wraps:
                wrappers.append(element)
    if position < len(html) and not stack[-1].skipped:
        parts.append(unescape(html[position:]))
    end_block()
    close_from(0)
    _empty_small(blocks, wrappers)
    return blocks, containers


def _empty_small(blocks: list[str], wrappers: list[Element]) -> None:
    """Empty the blocks of all wrappers that hold half of the page's text or less."""
    ends = [0, *accumulate(map(len, blocks))]
    done = 0
    for element in wrappers:  # in page order, so one within an emptied one is done
        if element.end > done and 2 * (ends[element.end] - ends[element.start]) <= ends[-1]:
            blocks[element.start:element.end] = [""] * (element.end - element.start)
            done = element.end


def content_path(html: str | None) -> tuple[str, int]:
    """Path of the container with the page's main text, and that text's length.

    This is the smallest one with most of the text. One inside an article or main element stands
    for that whole element. Otherwise it is widened to the container around it as long as that
    has headings, paragraphs or bare text of its own.
    """
    blocks, containers = page_blocks(html or "")
    ends = [0, *accumulate(map(len, blocks))]
    size = lambda c: ends[c.end] - ends[c.start]
    fitting = [(size(c), -order) for order, c in enumerate(containers)
               if size(c) >= MOST * ends[-1]]
    chosen = containers[-min(fitting)[1]]
    if chosen.article:
        chosen = chosen.article
    else:
        while chosen.parent and chosen.parent.container.loose:
            chosen = chosen.parent.container
    labels, element = [], chosen
    while element.parent:
        labels.append(element.label)
        element = element.parent
    return "/".join(["", *reversed(labels)]), size(chosen)


def text_at(html: str | None, path: str | None) -> str:
    """Blocks of all containers at the path and of the articles around them, one per line."""
    def inside(path: str) -> str:
        depth = path.count("/")
        blocks, containers = page_blocks(html or "", path)
        text, done = [], 0
        for container in containers:
            if container.on_path and container.depth == depth:
                whole = container.article or container
                text += blocks[max(whole.start, done):whole.end]
                done = max(done, whole.end)
        return "\n".join(filter(None, text))

    return path and inside(path) or inside(content_path(html)[0])


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html"
                 ) -> DataFrame:
    """Main text of every page.

    Adds ``text``, the page's blocks joined by line breaks, and ``n_chars``; columns of these
    names are replaced. White space within a block becomes one space and character references
    are decoded. NULL and empty pages, and pages without main text, have an empty text. Pages
    without a host vote together. An empty table gives an empty result.
    """
    rows, (url, html) = set_aside(pages, url_column, html_column)
    host, html = url_host(F.col(url)), F.col(html)

    @F.arrow_udf("struct<path: string, size: long>")
    def choices(pages: pa.Array) -> pa.Array:
        found = [content_path(page) for page in pages.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found],
                                                                    pa.int64())], ["path", "size"])

    @F.arrow_udf("string")
    def texts(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(map(text_at, pages.to_pylist(), paths.to_pylist()), type=pa.string())

    vote = choices.asNondeterministic()(html)  # so that the filter reuses it
    votes = (rows.select(host.alias("_host"), vote.alias("_vote"))
             .where("_vote.size > 0").groupBy("_host", F.col("_vote.path").alias("_path"))
             .agg(F.sum("_vote.size").alias("_size")))
    winners = stored(votes.groupBy("_host").agg(
        F.max_by("_path", F.struct("_size", "_path")).alias("_path")), "host-paths")
    joined = rows.withColumn("_of", host).join(
        winners, F.col("_of") == F.col("_host"), "left")
    read_again = joined.withColumn("text", texts(html, F.col("_path"))).withColumn(
        "n_chars", F.length("text").cast("long"))
    return put_back(read_again, pages.columns, "text", "n_chars")
