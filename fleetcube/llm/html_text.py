"""HTML extraction by deducing the template behind the pages of a host.

Pages made from one template share elements that occur equally often on every
page, while the elements of the content vary.  Each element, named by its path,
has an occurrence vector over the pages of its host; elements with equal
vectors form a class.  Classes of elements that stand once on each of their
pages, and nest in one another by path, are the template's frame.  Its
innermost container that still holds nearly all running text is the slot with
the article; menus, adverts and the like fill the other slots.  Text outside the
slot, such as a headline or lead, is kept too unless it is the template's own:
the same on pages with different articles.

A vector is kept as a hash summed over pages, so a host of any size is grouped
without gathering its pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table

#: Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|svg|iframe|textarea|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)

#: Elements that end a block of text; all others run on within it.
_BLOCKS = frozenset(("html head body main article section div header footer nav aside form p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd"
                     " table thead tbody tfoot tr td th caption blockquote pre figure figcaption address fieldset hr button select").split())
_CONTAINERS = ("html", "body", "main", "article", "section", "div", "td")
#: A new one of these closes an open paragraph or item of the same kind.
_SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

#: Elements that always hold menus, controls and the like.
_ASIDE = frozenset("head nav aside footer button select".split())
#: Names in class, id or role that usually mark menus, notices, adverts and reader comments.
_ASIDE_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|comments?|disqus|related|share|social|widget)(?:$|[_-])", re.I)
#: Names that tell what an element has or is filed under, such as has-sidebar, comments-open or category-social.
_STATE_NAME = re.compile(r"^(?:has|with|without|no|not|category|tag)[_-]|[_-](?:open|closed|enabled|disabled)$", re.I)
#: Names of what may be longer than a short article beside it.
_BESIDE_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|cookies?|consent|newsletter|popup|modal)(?:$|[_-])", re.I)
#: Elements that say that they hold the page's text.
_ARTICLE = re.compile(r">(?:article|main)\b")
#: Characters from which a block counts as running text rather than a label or link.
_RUNNING = 80


def _true_asides(parents: list[int], beside: list[bool], texts: list[tuple[int, int]]) -> set[int]:
    """Which of the elements that look like asides are such: those that don't hold most of the page's running text.

    Element 0 stands for the rest of the page; ``texts`` has the innermost
    such element and the length of every block.  Reader comments, adverts and
    notices are taken for the article only if nothing else is left.
    """
    text_outside = any(mark == 0 for mark, _ in texts)
    least = _RUNNING if any(n >= _RUNNING for _, n in texts) else 0
    held = [0] * len(parents)
    for mark, n in texts:
        held[mark] += n if n >= least else 0
    asides, kept = set(range(1, len(parents))), held[0]
    while True:
        larger = [m for m in asides if held[m] > kept and not (beside[m] and (kept or text_outside))]
        if not larger:
            return asides
        mark = max(larger, key=lambda m: (not beside[m], held[m]))
        while mark in asides:
            asides.remove(mark)
            kept += held[mark]
            mark = parents[mark]


def read_blocks(page: str | None) -> tuple[list[tuple[str, str]], dict[str, list[int]]]:
    """Blocks of text outside menus and the like, and the elements of a page.

    Returns (path, text) per block in page order, and per element path how
    often it occurs and how many characters of those blocks it holds.
    """
    page = page or ""
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    found_blocks: list[tuple[list[str], str, int]] = []
    parents, beside = [0], [False]
    elements: dict[str, list[int]] = {"": [1, 0]}
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not stack[-1][2]:
            found_blocks.append(([path for _, path, _, _ in stack], text, stack[-1][3]))

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if found["end"]:
            close((tag,))
            continue
        close(("p",), within=_CONTAINERS)
        if tag in _SELF_CLOSING:
            close(_SELF_CLOSING[tag], within=("ul", "ol", "dl", "table"))
        if tag == "hr":
            continue
        names = " ".join(_NAMES.findall(found["rest"] or ""))
        _, path, aside, mark = stack[-1]
        path = f"{path}>{tag}" + ("." + names.split()[0] if names.split() else "")
        page_header = tag == "header" and not _ARTICLE.search(path)
        telling = [n for n in names.split() if _ASIDE_NAME.search(n) and not _STATE_NAME.search(n)]
        if tag == "form" or (telling and tag not in ("html", "body")):
            parents.append(mark)
            beside.append(beside[mark] or (tag not in ("article", "main") and any(map(_BESIDE_NAME.search, telling))))
            mark = len(parents) - 1
        stack.append((tag, path, aside or page_header or tag in _ASIDE, mark))
        elements.setdefault(path, [0, 0])[0] += 1
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    end_block()
    if any(mark == 0 and _ARTICLE.search(paths[-1]) for paths, _, mark in found_blocks):
        asides = set(range(1, len(parents)))
    else:
        asides = _true_asides(parents, beside, [(mark, len(text)) for _, text, mark in found_blocks])
    blocks = []
    for paths, text, mark in found_blocks:
        if mark not in asides:
            blocks.append((paths[-1], text))
            for path in paths:
                elements[path][1] += len(text)
    return blocks, elements


def _own_texts(blocks: list[tuple[str, str]]) -> dict[str, int]:
    """A checksum per path of the text that stands directly in it."""
    sums: dict[str, int] = {}
    for path, text in blocks:
        sums[path] = crc32(text.encode("utf-8", "replace"), sums.get(path, 0))
    return sums


def _read_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        read = [read_blocks(page) for page in frame.pop("html")]
        own = [_own_texts(blocks) for blocks, _ in read]
        yield frame.assign(blocks=[[{"path": p, "text": t} for p, t in blocks] for blocks, _ in read],
                           longest=[crc32(max((t for _, t in blocks), key=len, default="").encode("utf-8", "replace")) for blocks, _ in read],
                           elements=[[{"path": p, "uses": n, "chars": c, "own": texts.get(p)} for p, (n, c) in found.items()]
                                     for (_, found), texts in zip(read, own)])


def find_main_slots(read: DataFrame, min_text: float = 0.8, min_pages: float = 0.05) -> DataFrame:
    """Per host, the frame elements that hold the article: ``host``, ``slots`` (paths, innermost first) and ``fixed``.

    A path counts if it stands once on each page that has it, shares its
    occurrence vector with another element, occurs on ``min_pages`` of the
    host's pages or more, and holds ``min_text`` of their text outside menus
    and the like.  A host with several templates has slots for each.  ``fixed``
    lists the paths whose text is the template's own: the same on all pages that
    have it, though their longest blocks differ.
    """
    elements = (read.withColumn("page_chars", F.element_at("elements", 1)["chars"])
                .select("host", "page_id", "page_chars", "longest", F.explode("elements").alias("e"))
                .groupBy("host", F.col("e.path").alias("path"))
                .agg(F.bit_xor(F.xxhash64("page_id", "e.uses")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("e.uses").alias("uses"),
                     F.sum("e.chars").alias("chars"), F.sum("page_chars").alias("page_chars"),
                     F.min("e.own").alias("own"), F.max("e.own").alias("other_own"),
                     F.min(F.when(F.col("e.own").isNotNull(), F.col("longest"))).alias("longest"),
                     F.max(F.when(F.col("e.own").isNotNull(), F.col("longest"))).alias("other_longest")))
    classes = elements.groupBy("host", "vector", "pages").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    hosts = elements.where(F.col("path") == "").select("host", F.col("pages").alias("host_pages"))
    container = F.regexp_extract("path", r">(\w+)[^>]*$", 1).isin(*_CONTAINERS)
    frame = (elements.where((F.col("uses") == 1) & container & (F.col("chars") >= F.col("page_chars") * F.lit(min_text)) & (F.col("chars") > 0))
             .join(classes, ["host", "vector", "pages"]).join(hosts, "host").where(F.col("pages") >= F.col("host_pages") * F.lit(min_pages)))
    depth = F.length(F.regexp_replace("path", "[^>]", ""))
    slots = frame.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(depth.alias("depth"), "path")), asc=False)["path"].alias("slots"))
    fixed = (elements.where((F.col("own") == F.col("other_own")) & (F.col("longest") != F.col("other_longest")))
             .groupBy("host").agg(F.collect_list("path").alias("fixed")))
    return slots.join(fixed, "host", "left").select("host", "slots", F.coalesce("fixed", F.array().cast("array<string>")).alias("fixed"))


def extract_main_text(pages: DataFrame, broadcast_hosts: int = 100_000) -> DataFrame:
    """The article text of every page.

    ``pages`` has a unique ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url``, ``text`` (one line per block, white
    space within a block as single spaces; empty if none) and ``n_chars``.  A
    page without any slot of its host's template gives all text outside menus
    and the like.  Pages with a null or odd url are taken as one host.  The
    slots of up to ``broadcast_hosts`` hosts go to the pages by broadcast, so that
    no text is shuffled; those of more are joined by a shuffle.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)), F.lit(""))
    schema = ("page_id long, url string, host string, blocks array<struct<path:string,text:string>>, longest long,"
              " elements array<struct<path:string,uses:long,chars:long,own:long>>")
    read = saved(pages.select("page_id", "url", host.alias("host"), "html").mapInPandas(_read_pages, schema), "blocks")
    slots = saved(find_main_slots(read).withColumnRenamed("host", "_host"), "slots")
    if slots.count() <= broadcast_hosts:
        slots = F.broadcast(slots)
    own = F.filter("slots", lambda s: F.exists("blocks", lambda b: F.concat(b["path"], F.lit(">")).startswith(F.concat(s, F.lit(">")))))
    placed = read.join(slots, F.col("host") == F.col("_host"), "left").withColumn("slot", F.coalesce(F.get(own, F.lit(0)), F.lit("")))
    kept = F.filter("blocks", lambda b: (F.col("slot") == "") | F.concat(b["path"], F.lit(">")).startswith(F.concat(F.col("slot"), F.lit(">")))
                    | ~F.array_contains("fixed", b["path"]))
    return (placed.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
