"""The main text of web pages.

The parser's events are read in one pass and laid out as lines: one per block of text, with the
characters and the tags it holds. Lines of main text have much text for few tags, menus the
reverse. The ratios are smoothed along the page with a Gaussian, lines are clustered around a
threshold, and the innermost element that holds all dense lines is the content region. All its lines
are taken, short ones too, but for parts that name themselves as something else: menus, headers,
footers, side bars, notices, adverts, forms and comments. A part that holds the page's article or ``main``
element is taken whatever its name, and so is one that holds most of the dense text of a page without them, unless
it names itself an advert or a request. Inside an article, only names that never mean a part of it count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import ship_by_value

ship_by_value(__name__)

# Elements that hold no main text, whatever their names. A form may be around the whole page.
LEFT_OUT = frozenset("""head title nav header footer aside button select textarea script style noscript
template iframe svg object dialog menu""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track wbr""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr img""".split())
# Elements that may be a region of content. Paragraphs and the like belong to what is around them.
CONTAINERS = frozenset("html body main article div td".split())
CLOSES_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2
h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
# Words in a class, id or role that mark a part as something other than the main text.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|"
    r"side-?bar\w*|aside|related|recommend\w*|share|sharing|social|newsletter|subscribe|signup|login|cookies?|"
    r"consent|notice|notification|alert|popup|modal|overlay|comments?|comment-\w+|disqus\w*|replies|reply|"
    r"widget|search|pagination|pager|copyright|legal|complementary|contentinfo|navigation|toolbar)(?=$|[\s_-])", re.I)
# Names that only say what else a part has or lacks, or how it is laid out: ``with-sidebar``, ``no-comments``.
MODIFIER = re.compile(
    r"(?<!\S)(?:(?:with|without|has|have|no|non|not|hide|show)[_-]\S+"
    r"|\S+[_-](?:open|closed|enabled|disabled|on|off|left|right|none|layout|active|visible|hidden))(?!\S)", re.I)
# Parts that have articles and long texts of their own.
OTHER_TEXTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus\w*|replies|reply|related|recommend\w*)(?=$|[\s_-])", re.I)
# What interrupts a text wherever it stands, however long it is.
INTERRUPTIONS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|newsletter|subscribe|signup|login|cookies?|consent|popup|modal|"
    r"share|sharing|social|nav\w*|menu|breadcrumbs?|side-?bar\w*|comments?|comment-\w+|disqus\w*|replies|reply|related|"
    r"recommend\w*|toolbar|pagination|pager)(?=$|[\s_-])", re.I)
SPREAD = 1.0  # Of the Gaussian, in lines.
PROSE = 25.0  # Characters for each tag from which a line is dense, however dense others are.


@dataclass
class Line:
    region: tuple[int, ...]
    others: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    tags: int = 0


class Lines(HTMLParser):
    """The page's lines, with the containers and the parts other than the main text each lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int]] = []  # Tag, whether left out, number if a container.
        self.others: dict[int, bool] = {}  # By number: other parts, and whether of OTHER_TEXTS.
        self.interruptions: set[int] = set()
        self.around_main: set[int] = set()
        self.hidden = 0
        self.count = 0
        self.tags = 0
        self.here = Line(())

    def end_line(self) -> None:
        if self.here.parts:
            self.here.tags = self.tags
            self.lines.append(self.here)
            self.tags = 0
        inside = tuple(n for _, _, n in self.open if n)
        self.here = Line(inside, tuple(n for n in inside if n in self.others))

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in CLOSES_PARAGRAPH:
            self.close_paragraph()
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        names = MODIFIER.sub("", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        in_article = any(t == "article" for t, _, _ in self.open)
        hides = tag in LEFT_OUT and not (in_article and tag == "header") or any(k == "hidden" for k, _ in attrs)
        interrupts = bool(names and INTERRUPTIONS.search(names))
        other = tag == "form" or tag not in ("html", "body", "main", "article") and (
            interrupts or not in_article and bool(names and OTHER_PARTS.search(names)))
        self.hidden += hides
        self.count += 1
        if other:
            self.others[self.count] = bool(OTHER_TEXTS.search(names))
            if interrupts:
                self.interruptions.add(self.count)
        if tag in ("main", "article") and not any(self.others.get(n) for _, _, n in self.open):
            self.around_main.update(n for _, _, n in self.open)
        self.open.append((tag, hides, self.count if other or tag in CONTAINERS else 0))
        if tag not in INLINE:
            self.end_line()

    def close_paragraph(self) -> None:
        """A paragraph ends where a new block begins, within its container."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p":
                return self.close_from(i)
            if self.open[i][0] in CONTAINERS or self.open[i][1]:
                return None

    def close_from(self, i: int) -> None:
        self.end_line()
        self.hidden -= sum(h for _, h, _ in self.open[i:])
        del self.open[i:]
        self.end_line()

    def handle_endtag(self, tag):
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in INLINE:
                    if not any(t not in INLINE for t, _, _ in self.open[i:]):
                        self.hidden -= sum(h for _, h, _ in self.open[i:])
                        del self.open[i:]
                    return
                return self.close_from(i)
            if tag in INLINE and self.open[i][0] in CONTAINERS:
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data):
        if not self.hidden and data:
            self.here.parts.append(data)


def smooth(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SPREAD)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SPREAD ** 2))
    padded = np.pad(values, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def dense_lines(lines: list[tuple[Line, str]]) -> list[tuple[Line, str]]:
    """The lines with much text for few tags, compared with the page's mean."""
    dense = smooth(np.array([len(text) / max(1, line.tags) for line, text in lines], np.float64))
    least = min(dense.mean(), dense.max(), PROSE)
    return [line for line, d in zip(lines, dense) if d >= least]


def left_out(page: Lines, lines: list[tuple[Line, str]]) -> set[int]:
    """The parts other than the main text, without those that hold it in spite of their name."""
    dense = dense_lines(lines)
    texts_apart = {n for n, apart in page.others.items() if apart}
    main = [(line, text) for line, text in dense if texts_apart.isdisjoint(line.others)]
    if not main:
        main, texts_apart = dense, set()
    sizes: Counter[int] = Counter()
    for line, text in main:
        for n in line.region:
            sizes[n] += len(text)
    most = sum(len(text) for _, text in main) / 2
    out = {n for n in page.others if n in texts_apart or n not in page.around_main and (
        sizes[n] <= most or n in page.interruptions or bool(page.around_main))}
    if all(not out.isdisjoint(line.others) for line, _ in main):
        # Every block of the text is in a part of its own.
        out = {n for n in out if not sizes[n]}
    return out


def main_text(html: str | None) -> str:
    """The main text, a line for each block; empty where there is none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = [(line, text) for line in page.lines if (text := " ".join("".join(line.parts).split()))]
    if any(line.others for line, _ in lines):
        other = left_out(page, lines)
        lines = [(line, text) for line, text in lines if other.isdisjoint(line.others)]
    if not lines:
        return ""
    # The region is the innermost container of all dense lines.
    shared = set.intersection(*[set(line.region) for line, _ in dense_lines(lines)])
    region = max(shared, default=0)
    return "\n".join(text for line, text in lines if not region or region in line.region)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    White space inside a block becomes one space; nothing else in a region is dropped. Null and
    empty pages, and pages without main text, have an empty text. Repeated rows are read each, and
    columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype="object")

    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
