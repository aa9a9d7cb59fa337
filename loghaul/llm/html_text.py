"""Extract the main text of web pages by tag-path ratios.

Every piece of text hangs on a path of tags from the root.  Pieces with the same
path play the same part in a page, so the path is judged, not the piece: by the
text it carries outside links and by its punctuation, per block.  Ratios are
smoothed with those of the neighbouring paths, so that headings and one-word
paragraphs count as the text around them, and summed up for each container.

The best container is the article's core.  The article is the smallest element
around all containers whose ratios come near the core's, or the article element
that holds the core.  All its text is kept, short parts and headings included,
but for parts that are links alone, doubtful ones with low ratios, and reader
comments: alike blocks in a row behind the core.

Tags, roles and class words that tell menus, notices or sidebars make what they
hold worth less; wrappers bear such names as well, so the ratios decide.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from math import exp, log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text runs on in the text around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that hold other blocks and can be an article's core; those of PARTS may also stand beside it.
PARTS = frozenset("article main section div".split())
CONTAINERS = PARTS | {"td", "li", "body"}
# Elements that end an open paragraph or list item of their kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
CLOSE_WITHIN = PARTS | {"td", "body", "ul", "ol", "dl", "table"}
# Elements that never show text of an article.
DROPPED = frozenset("title script style template button select textarea iframe svg canvas".split())
# Elements that can stand in a page's head.
HEAD = frozenset("head title script style noscript template base link meta".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements and roles beside an article; one around it holds a main heading, article or main element.
BESIDE = frozenset("nav footer aside dialog menu noscript".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu".split())
CENTRAL = frozenset("article main h1".split())
# Class or id words of blocks beside an article, but also of wrappers around it.
NAMES = frozenset("ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
                  "related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing about a block; a name of other words beside those above is less telling.
PLAIN = frozenset("area bar block bottom box container content inner item items left list main page right section site "
                  "slot top wrap wrapper".split())
# Words of a site's head, and those that make it the head of an article.
HEADERS = frozenset("banner header masthead".split())
OWN = frozenset("article entry post story".split())
# What a doubtful element's text is worth, by how telling its name is.
DOUBT, SLIGHT_DOUBT = log(0.05), log(0.5)
# What text is worth more inside an article or main element.
MARKED = log(1.25)
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？]")
THRESHOLD = 0.2


class Piece(NamedTuple):
    element: int
    block: int
    linked: bool
    text: str


class _Page(HTMLParser):
    """The elements of a page, numbered in order with their parents' numbers, and the pieces of text it shows."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.path, self.doubt, self.beside = [""], [0], [0], [0.0], [False]
        self.container = [0]  # nearest container or doubtful element, itself included
        self.paths: dict[tuple[int, str], int] = {}
        self.pieces: list[Piece] = []
        self.block = 0
        self.open = [0]
        self.tags = Counter()  # open elements by tag

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self._end_head()
        if tag not in INLINE:
            self.block += 1
            # A block ends an open paragraph, and what was left open inside it.
            self._close(CLOSES.get(tag, ()) + ("p",), until=CLOSE_WITHIN)
        if tag == "br" and self.pieces:
            self.handle_data(" ")
        if tag in VOID:
            return
        values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        beside = tag in BESIDE or values.get("role") in ROLES
        parent, number = self.open[-1], len(self.tag)
        # Classes with digits number single elements, not their part in the page.
        kinds = [c for c in values.get("class", "").split() if not re.search(r"\d", c)]
        path = self.path[parent]
        if tag not in INLINE:
            path = self.paths.setdefault((path, ".".join([tag, *kinds])), len(self.paths) + 1)
        self.tag.append(tag)
        self.parent.append(parent)
        self.path.append(path)
        doubt = DOUBT if beside or tag == "form" else self._named(tag, values)
        self.doubt.append(doubt)
        self.beside.append(beside)
        self.container.append(number if doubt or tag in CONTAINERS else self.container[parent])
        self.open.append(number)
        self.tags[tag] += 1

    def _named(self, tag: str, values: dict[str, str]) -> float:
        """How doubtful an element's class and id make it."""
        if tag in ("html", "body", "article", "main"):
            return 0.0
        names = [set(re.findall(r"[a-z]+", n)) for n in f"{values.get('class', '')} {values.get('id', '')}".split()]
        everything = set().union(*names)
        if OWN.isdisjoint(everything) and not self.tags["article"] and not self.tags["main"]:
            if tag == "header" or not HEADERS.isdisjoint(everything):
                return DOUBT
        telling = [n for n in names if not NAMES.isdisjoint(n)]
        if any(n <= NAMES | PLAIN for n in telling):
            return DOUBT
        return SLIGHT_DOUBT if telling else 0.0

    def _end_head(self):
        """Text and elements of the body end a head left open."""
        if self.tags["head"] and not self.tags["template"]:
            self._close(("head",))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        self._close((tag,))

    def _close(self, tags, until=frozenset()):
        if not any(self.tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[at]]
            if tag in tags:
                self.tags.subtract(self.tag[e] for e in self.open[at:])
                del self.open[at:]
                return
            if tag in until:
                return

    def handle_data(self, data):
        if any(self.tags[tag] for tag in DROPPED):
            return
        if self.tags["head"] and data.strip():
            self._end_head()
        self.pieces.append(Piece(self.open[-1], self.block, self.tags["a"] > 0, data))


def _ratios(page: _Page, pieces: list[Piece]) -> dict[int, float]:
    """Smoothed ratio of every path with text outside links: such text and its punctuation, for each block."""
    length, marks, count, held = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(dict)
    block = {}
    for p in pieces:
        path = page.path[p.element]
        length[path] += 0 if p.linked else len(p.text.strip())
        marks[path] += len(PUNCTUATION.findall(p.text))
        count[path] += block.get(path) != p.block
        block[path] = p.block
        held[page.path[page.container[p.element]]][path] = True
    smooth = {}
    for order in map(list, held.values()):
        ratio = [length[p] / count[p] * (1 + marks[p] / count[p]) for p in order]
        for i, p in enumerate(order):
            if length[p]:
                smooth[p] = (2 * ratio[i] + ratio[max(i - 1, 0)] + ratio[min(i + 1, len(ratio) - 1)]) / 4
    return smooth


class _Sums:
    """What the subtree of every element holds: headings, central elements, words outside links, links, blocks of text."""

    def __init__(self, page: _Page, pieces: list[Piece]):
        n = len(page.tag)
        self.heading = [t in HEADINGS for t in page.tag]
        self.central = [t in CENTRAL for t in page.tag]
        self.nested = [False] * n  # holds another block
        self.plain, self.links, self.blocks = [0] * n, [0] * n, [0] * n
        self.first = [len(pieces)] * n  # number of the first piece
        block = None
        for i, p in enumerate(pieces):
            self.links[p.element] += p.linked
            self.plain[p.element] += not p.linked and any(map(str.isalnum, p.text))
            self.blocks[p.element] += p.block != block
            self.first[p.element] = min(self.first[p.element], i)
            block = p.block
        for e in range(n - 1, 0, -1):
            up = page.parent[e]
            self.heading[up] |= self.heading[e]
            self.central[up] |= self.central[e]
            self.nested[up] |= self.nested[e] or page.tag[e] not in INLINE
            self.first[up] = min(self.first[up], self.first[e])
            for sums in (self.plain, self.links, self.blocks):
                sums[up] += sums[e]


def _comments(page: _Page, pieces: list[Piece], sums: _Sums, around: list[bool], last: int, marked: int) -> set[int]:
    """Alike blocks in a row behind piece `last`, the core's end, without headings.

    Inside the article element `marked` (0: none) they also need to begin with a line without punctuation, their writer.
    """
    rows, broken = defaultdict(list), set()
    inside = [False] * len(page.tag)
    for e in range(1, len(page.tag)):
        inside[e] = inside[page.parent[e]] or e == marked
        if page.tag[e] not in PARTS | {"li"} or sums.first[e] == len(pieces):
            continue
        row = page.parent[e], page.path[e]
        signed = sums.blocks[e] > 1 and not PUNCTUATION.search(pieces[sums.first[e]].text)
        if (around[e] or sums.first[e] <= last or sums.heading[e] or not sums.nested[e]
                or (marked and inside[e] and not signed)):
            broken.add(row)
        rows[row].append(e)
    return {e for row, found in rows.items() if len(found) > 1 and row not in broken for e in found}


def _article(page: _Page, pieces: list[Piece]) -> set[int]:
    """The elements whose own text belongs to the article."""
    n, ratio, sums = len(page.tag), _ratios(page, pieces), _Sums(page, pieces)
    worth, best = [0.0] * n, [0.0] * n  # sum and maximum of the ratios of a container's pieces
    for p in pieces:
        if not p.linked:
            value, at = ratio[page.path[p.element]], page.container[p.element]
            worth[at] += value
            best[at] = max(best[at], value)
    doubt, marked, shut = page.doubt[:], [0] * n, [False] * n
    for e in range(1, n):
        up = page.parent[e]
        doubt[e] += doubt[up]
        marked[e] = e if page.tag[e] == "article" else marked[up]
        shut[e] = shut[up] or (page.beside[e] and not sums.central[e])
    cores = [e for e in range(n) if worth[e] and not shut[e] and (page.doubt[e] > DOUBT or sums.central[e])]
    if not cores:
        return set()
    core = max(cores, key=lambda e: log(worth[e]) + doubt[e] + (MARKED if marked[e] else 0))

    around, e = [False] * n, core
    while e:
        around[e], e = True, page.parent[e]
    around[0] = True
    last = max(i for i, p in enumerate(pieces) if page.container[p.element] == core)
    comments = _comments(page, pieces, sums, around, last, marked[core])
    # Of each element: the nearest one around the core, whether it is in comments, and the best ratio inside.
    anchor, said, inner = list(range(n)), [False] * n, best[:]
    for e in range(1, n):
        up = page.parent[e]
        anchor[e] = e if around[e] else anchor[up]
        said[e] = said[up] or e in comments
    for e in range(n - 1, 0, -1):
        inner[page.parent[e]] = max(inner[page.parent[e]], inner[e])
    near = lambda e, value: value * exp(doubt[e] - doubt[anchor[e]]) >= THRESHOLD * best[core]
    menu = [sums.links[e] > 1 and not sums.plain[e] and not sums.heading[e] and page.tag[e] not in INLINE | {"p"}
            for e in range(n)]
    top = marked[core] or min(anchor[e] for e in range(n) if e == core or (
        best[e] and not said[e] and doubt[e] - doubt[anchor[e]] > DOUBT and near(e, best[e])))
    # A wrapper of nothing but plain text belongs to the article as well.
    mixed = [bool(page.doubt[e]) or menu[e] or said[e] for e in range(n)]
    for e in range(n - 1, 0, -1):
        mixed[page.parent[e]] |= mixed[e]
    while not marked[core] and page.tag[page.parent[top]] in ("div", "section") and not mixed[page.parent[top]]:
        top = page.parent[top]
    whole = page.tag[top] not in ("", "html", "body")

    kept = [False] * n
    for e in range(top, n):
        if around[e]:
            kept[e] = True
            continue
        low = (page.doubt[e] or (not whole and around[page.parent[e]] and page.tag[e] in PARTS)) and not near(e, inner[e])
        kept[e] = kept[page.parent[e]] and not (menu[e] or low or said[e])
    found = {e for e in range(n) if kept[e]}
    return found | _heading(page, pieces, found, shut, doubt, doubt[core])


def _heading(page: _Page, pieces: list[Piece], found: set[int], shut: list[bool], doubt: list[float],
             least: float) -> set[int]:
    """The main heading that stands before the article in an element of its own, if the article has none."""
    if any(page.tag[e] == "h1" for e in found):
        return set()
    heading = 0
    for p in pieces:
        if p.element in found:
            break
        e = p.element
        while page.tag[e] in INLINE:
            e = page.parent[e]
        if page.tag[e] == "h1" and not p.linked and not shut[e] and doubt[e] >= least:
            heading = heading or e
    inside = {heading} if heading else set()
    for e in range(heading + 1, len(page.tag) if heading else 0):
        if page.parent[e] in inside:
            inside.add(e)
    return inside


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    found = _article(page, [p for p in page.pieces if p.text.strip()])
    blocks = defaultdict(list)
    for p in page.pieces:
        if p.element in found:
            blocks[p.block].append(p.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_column: str = "html", to: str = "text") -> DataFrame:
    """Replace the html of every page by its main text; null and empty pages have an empty one.

    Other columns stay, except an earlier column of the new one's name.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("_text", extracted(html_column)).drop(html_column, to).withColumnRenamed("_text", to)
