"""Main text of web pages, found through the template that a host's pages share.

What a template writes occurs equally often on each page, whatever the article
says.  Tokens are elements and blocks of text, and those that occur equally often on
the same pages form a class.  Classes on most pages of a host are its template:

* An element that can be the slot of the main text occurs once on each page that has it.
  Of such elements that hold most of the text outside menus and the like, the
  innermost one is the slot; an ``article`` among them goes first.
* Blocks of text in a class are template text wherever they stand, such as an
  advert that is put into every article.  They are nested in the slot and leave
  the article around them open.  Classes that make up half of a host's text are no
  template: its pages are copies of one article.

An occurrence vector is kept as a sum of page hashes, which is the same for all
tokens of a class.  So only sums are kept, and a host with any number of pages
costs one row for each token and task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import annotated, map_arrow, written

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\w[^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>", re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title", "textarea", "select"}
#: Elements beside the article.
BESIDE = {"nav", "header", "footer", "aside", "button", "dialog", "menu"}
#: Elements that hold other blocks; only these are followed.
HOLDERS = {"article", "main", "section", "div", "body", "table", "ul", "ol", "form"} | BESIDE | SILENT
#: Elements within a line; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "ins", "del", "label", "img"}
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
NOISE = re.compile(r"(?:^|[-_ ])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe"
                   r"|comments?|respond|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|social|related|widget)(?:$|[-_ ])", re.I)
ARTICLE = "article"
HIDDEN = -1
FRAME = 3
LEAST_PAGES = 4  # pages that a block of text is on before it can be part of a template


def elements(html: str):
    """Text and the holder tags of a page in order: ``("text", str, "")``, ``("open" | "close", tag, name)``, ``("gap", "", "")``."""
    at, silent = 0, ""
    while m := TOKEN.search(html, at):
        if m.start() > at:
            yield "text", html[at:m.start()], ""
        at = m.end()
        if not (tag := (m[2] or "").lower()):
            continue
        if tag in ("script", "style", "textarea", "title") and not m[1]:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in HOLDERS:
            named = " ".join("".join(x) for x in NAMED.findall(m[3])) if m[3] and not m[1] else ""
            yield ("close" if m[1] else "open"), tag, named
        elif tag not in INLINE:
            yield "gap", "", ""
    if at < len(html):
        yield "text", html[at:], ""


class Element(NamedTuple):
    tag: str
    name: str  # the tag with class and id
    place: int  # among the elements of the page
    area: int  # place of the innermost menu, advert, comment or the like around it or at it; 0 outside them, HIDDEN if never main text


def walk(html: str):
    """Text with the elements around it: ``(open elements, text or None)``; None starts an element or block."""
    stack: list[Element] = []
    place = 0
    for kind, value, named in elements(html):
        if kind == "text":
            yield stack, value
            continue
        if kind == "open":
            if value == "body":
                stack.clear()  # the end of the head may be missing
            place += 1
            area = stack[-1].area if stack else 0
            if value in SILENT or value in BESIDE:
                area = HIDDEN
            elif area != HIDDEN and value != "body" and (value == "form" or NOISE.search(named)):
                area = place
            stack.append(Element(value, f"{value}.{named}" if named else value, place, area))
        elif kind == "close":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == value), None)
            if depth is not None:  # an end without a start is ignored, missing ends are added
                del stack[depth:]
        yield stack, None


def main_area(letters: dict[int, int], holders: set[int]) -> int:
    """The area of a page's main text, given the letters in each and the areas that hold other elements.

    That is the one outside menus and the like, unless an element marked as
    such holds others and has over ``FRAME`` times as much text of its own: then
    it is a frame around the page, such as a form or ``<div class="no-sidebar">``.
    """
    largest = max(holders & letters.keys(), key=letters.get, default=0)
    return largest if letters.get(largest, 0) > FRAME * letters.get(0, 0) else 0


def block_token(text: str) -> int:
    """A block of text as a 64-bit number, whatever its white space."""
    return xxhash.xxh64_intdigest(" ".join(text.split())) - (1 << 63)


def blocks(html: str) -> dict[int, tuple[int, int]]:
    """Blocks of text outside menus and the like, by token: how often each is there and its letters in total."""
    found: dict[int, tuple[int, int]] = {}
    text = ""
    for stack, more in [*((e[-1:], t) for e, t in walk(html)), ((), None)]:
        if more is None:
            if text and not text.isspace():
                times, letters = found.get(token := block_token(text), (0, 0))
                found[token] = times + 1, letters + len(text)
            text = ""
        elif not stack or stack[0].area != HIDDEN:
            text += more
    return found


def main_text(html: str | None, slot: str | None = None, template: list[int] | None = None) -> str:
    """Blocks of text within ``slot``, without menus, the like and the blocks of the ``template`` in it.

    If the slot holds less than half of the text beside it, the page's other
    main text is taken too.
    """
    parts: list[tuple[int | None, bool, str]] = []
    letters: Counter[int] = Counter()
    inside: Counter[int] = Counter()
    holders: set[int] = set()
    for stack, text in walk(html or ""):
        if text is None:
            parts.append((None, True, " "))
            holders.update(e.area for e in stack[-2:-1])
            continue
        area = stack[-1].area if stack else 0
        if area == HIDDEN:
            continue
        # What is marked around the slot does not count, only what is marked within it.
        within = any(e.area == area and slot in (e.tag, e.name) for e in stack)
        parts.append((area, within, text))
        if not text.isspace():
            letters[area] += len(text)
            if within:
                inside[area] += len(text)
    whole = 2 * inside.total() <= max(letters[area] for area in (0, *inside))
    main = main_area(letters, holders)
    if template:
        parts = _open_parts(parts, set(template))
    return " ".join(unescape("".join(text for area, within, text in parts if within or (whole and area == main))).split())


def _open_parts(parts: list[tuple[int | None, bool, str]], template: set[int]) -> list[tuple[int | None, bool, str]]:
    """The parts without blocks that the template writes."""
    kept, block = [], []
    for part in [*parts, (None, True, " ")]:
        if part[0] is not None:
            block.append(part)
            continue
        if block and block_token("".join(text for _, _, text in block)) not in template:
            kept += block
        kept.append(part)
        block = []
    return kept


def occurrences(html: str) -> dict[str, tuple[int, int, int]]:
    """For each element name of a page: times it occurs, place of its first start, 1 if it holds most of the main text.

    An element counts under its tag and under its tag with class and id, which
    may name the single page.  The page itself has an empty name; a page
    without main text has no elements.
    """
    times: Counter[str] = Counter()
    letters: dict[int, Counter[str]] = defaultdict(Counter)
    first: dict[str, int] = {}
    holders: set[int] = set()
    last = 0
    for stack, text in walk(html):
        if text is None:
            if stack and stack[-1].place > last:
                last = stack[-1].place
                holders.update(e.area for e in stack[-2:-1])
                for name in {stack[-1].tag, stack[-1].name}:
                    times[name] += 1
                    first.setdefault(name, last)
        elif not text.isspace() and (area := stack[-1].area if stack else 0) != HIDDEN:
            for name in {""}.union(*((e.tag, e.name) for e in stack if e.area == area)):
                letters[area][name] += len(text)
    main = letters[main_area({area: held[""] for area, held in letters.items()}, holders)]
    if not main:
        return {}
    return {"": (1, 0, 1)} | {name: (n, first[name], int(2 * main[name] > main[""])) for name, n in times.items()}


def host(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, slot, template)``: the element that holds the main text of each host's pages, and text that the template writes."""

    def scan(batches):
        for batch in batches:
            sums: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(counts))
            for site, html in zip(*(batch[c].to_pylist() for c in ("host", "html"))):
                html = html or ""
                page, found = xxhash.xxh32_intdigest(html), blocks(html)
                rows = [((site, name, None), (1, times, place, holds, 0, sum(n for _, n in found.values()))) for name, (times, place, holds) in occurrences(html).items()]
                rows += [((site, None, token), (1, 0, 0, 0, page * times, letters)) for token, (times, letters) in found.items()]
                for key, values in rows:
                    entry = sums[key]
                    for i, x in enumerate(values):
                        entry[i] += x
            columns = list(zip(*((*key, *entry) for key, entry in sums.items()))) or [()] * (3 + len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if i < 2 else pa.int64()) for i, c in enumerate(columns)], ["host", "name", "token", *counts])

    counts = ["pages", "times", "place", "holds", "vector", "letters"]
    parts = map_arrow(pages.select("host", "html"), scan, "host string, name string, token bigint, " + ", ".join(f"{c} bigint" for c in counts))
    tokens = parts.groupBy("host", "name", "token").agg(*(F.sum(c).alias(c) for c in counts))
    tags = written(tokens.where(F.col("name").isNotNull() | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    sites = tags.where("name = ''").select("host", F.col("pages").alias("all_pages"), F.col("letters").alias("all_letters"))
    valid = tags.join(sites, "host").where("name <> '' and times = pages and 2 * pages > all_pages and 2 * holds > pages")
    # Nested elements start later.
    inner = F.max_by("name", F.struct(F.regexp_extract("name", r"^\w+", 0) == ARTICLE, F.col("place") / F.col("pages"), "name"))
    slot = valid.groupBy("host").agg(inner.alias("slot"))
    classes = (tags.where("token is not null").join(sites, "host").where("2 * pages > all_pages").groupBy("host", "all_letters", "vector", "pages")
               .agg(F.sum("letters").alias("letters"), F.collect_list("token").alias("tokens")))
    texts = (classes.groupBy("host", "all_letters").agg(F.sum("letters").alias("letters"), F.flatten(F.collect_list("tokens")).alias("template"))
             .where("2 * letters < all_letters").select("host", "template"))
    return slot.join(texts, "host", "full")


def extract(pages: DataFrame, broadcast_hosts: int = 50_000) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    Each host's template gives the slot of the text and the blocks in it that are
    no part of the article; a page whose slot holds less than half of its text gives all
    text outside menus and the like.  Character references are decoded, white space in a block
    becomes one space, and blocks are joined by one.  A null page or one
    without text gives an empty text.  Up to ``broadcast_hosts`` templates are sent
    to all tasks; beyond that, pages are joined to them by host.
    """
    rows = pages.select("page_id", "url", "html", host().alias("host"))
    found = written(host_templates(rows), "page-templates")
    rows = rows.join(F.broadcast(found) if found.count() <= broadcast_hosts else found, "host", "left")

    return annotated(rows, ["html", "slot", "template"], lambda *inputs: [pa.array(map(main_text, *inputs), pa.string())],
                     "text string", ["page_id", "url"])
