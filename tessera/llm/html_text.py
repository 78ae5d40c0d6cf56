"""Visible text of HTML pages, laid out as a reader sees it.

Markup is read into a tree: elements close where the rules of HTML imply it (a new paragraph,
list item, row or cell ends the last one), a cell outside a row begins one, void elements hold
nothing, and stray end tags are left out.  The tree is then rendered: hidden parts give nothing, blocks stand on their own lines
with blank lines between paragraphs, list items get their marks, and table cells are aligned.
A cell longer than ``WIDEST`` does not widen its column, and the cells after it move on.  Where
a cell holds several blocks, the table lays out the page: the cells of that row follow each other
as blocks.  What stands in a table but outside its cells comes before the table.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import hand_over

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their contents are text up to the end tag, not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Never shown.
UNSEEN = frozenset("head script style template noscript title iframe noembed noframes datalist meta link object svg".split())
#: Start on a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table ul".split()
)
#: Hold the cells of a table.
TABLE_PARTS = frozenset("thead tbody tfoot tr".split())
#: Tables inside so many others are rendered as plain blocks.
DEEPEST = 20
#: Characters of a cell that still widens its column, and most blanks before a cell; so the text stays in proportion to the page.
WIDEST, FARTHEST = 60, 200
#: Cells reaching down from rows above that a row is laid out around.
MOST_ABOVE = 100
#: Set apart by blank lines.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: For each start tag, the open elements that it ends, and the elements beyond which it ends none.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
}
_ENDS_PARAGRAPH = ({"p"}, {"td", "th", "li", "button", "table", "object"})


@dataclass(slots=True)
class Element:
    tag: str
    hidden: bool = False
    start: int = 1
    around_cells: bool = False
    columns: int = 1
    rows: int = 1
    children: list[Element | str] = field(default_factory=list)


def _element(tag: str, attributes: str) -> Element:
    if not attributes.strip():
        return Element(tag, tag in UNSEEN)
    found = {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
    style = found.get("style", "").lower().replace(" ", "")
    hidden = tag in UNSEEN or "hidden" in found or "display:none" in style or "visibility:hidden" in style
    if tag == "input" or tag == "dialog" and "open" not in found:
        hidden = True
    element = Element(tag, hidden, _number(found.get("start")))
    if tag in ("td", "th"):
        element.columns, element.rows = (max(1, _number(found.get(span))) for span in ("colspan", "rowspan"))
    return element


def _number(value: str | None) -> int:
    """The number that an attribute states, 1 if none."""
    return int(value) if value and value.isascii() and value.isdigit() and len(value) < 10 else 1


class _Builder:
    """The open elements while a page is read."""

    def __init__(self) -> None:
        self.root = Element("")
        self.open = [self.root]
        self.count: Counter[str] = Counter()

    def add(self, child: Element | str) -> None:
        self.open[-1].children.append(child)

    def enter(self, element: Element) -> None:
        self.open.append(element)
        self.count[element.tag] += 1

    def leave(self, tag: str) -> None:
        """End the innermost open ``tag`` and all inside it, if there is one."""
        while self.count[tag]:
            last = self.open.pop().tag
            self.count[last] -= 1
            if last == tag:
                return

    def imply_end(self, tags: set[str], beyond: set[str]) -> None:
        """End all open elements among ``tags`` that stand inside the innermost of ``beyond``."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in beyond:
                return
            if self.open[i].tag in tags:
                self.leave(self.open[i].tag)
                self.imply_end(tags, beyond)
                return

    def place_in_table(self, tag: str) -> None:
        """Before a row or cell: begin the row that a cell lacks, and note which elements stand around it."""
        if not self.count["table"]:
            return
        if tag in ("td", "th") and next(e.tag for e in reversed(self.open) if e.tag in ("tr", "table")) == "table":
            self.place_in_table("tr")
            row = Element("tr")
            self.add(row)
            self.enter(row)
        for element in reversed(self.open):
            if element.tag == "table" or element.around_cells:
                return
            element.around_cells = True


def parse(markup: str) -> Element:
    """The tree of ``markup`` under a nameless root."""
    tree, at = _Builder(), 0
    while found := _MARKUP.search(markup, at):
        if found.start() > at:
            tree.add(html.unescape(markup[at : found.start()]))
        at = found.end()
        ends, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ends:
            tree.leave(tag)
            continue
        if tag in BLOCKS:
            tree.imply_end(*_ENDS_PARAGRAPH)
        if tag in IMPLIED:
            tree.imply_end(*IMPLIED[tag])
        if tag in TABLE_PARTS or tag in ("td", "th"):
            tree.place_in_table(tag)
        element = _element(tag, attributes)
        tree.add(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE).search(markup, at)
            body = markup[at : end.start()]
            element.children.append(html.unescape(body) if tag == "textarea" else body)
            at = end.end()
        elif tag not in VOID:
            tree.enter(element)
    if at < len(markup):
        tree.add(html.unescape(markup[at:]))
    return tree.root


class _Lines:
    """Text that grows by words, line breaks and blank lines."""

    def __init__(self, tables: int = 0) -> None:
        """``tables``: the tables around this text."""
        self.tables = tables
        self.parts: list[str] = []
        self.breaks = 2
        self.space = False
        self.blocks = False  # whether blocks part the text
        self.parted = False

    def add(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            text = _SPACE.sub(" ", text)
            self.space |= text.startswith(" ")
            after, text = text.endswith(" "), text.strip(" ")
            if not text:
                return
            if self.space and not self.breaks:
                self.parts.append(" ")
            self.space = after
        if text:
            self.parts.append(text)
            self.breaks = 0
            self.blocks |= self.parted

    def line(self, breaks: int = 1) -> None:
        """Make sure that the next text stands after so many line breaks, but at the very start."""
        if self.breaks < breaks:
            self.parts.append("\n" * (breaks - self.breaks))
            self.breaks = breaks
            self.parted = True
        self.space = self.space and not breaks

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def _columns(rows: list[list[Element]]) -> Iterator[list[int]]:
    """The column where each cell of each row begins, beside the cells that reach down from rows above."""
    down: list[tuple[int, int, int]] = []  # first column, the one after the last, rows still to come
    for row in rows:
        column, above, places, further = 0, iter([*down, (math.inf, 0, 0)]), [], []
        start, end, _ = next(above)
        for cell in row:
            while start <= column:
                column = max(column, end)
                start, end, _ = next(above)
            places.append(column)
            if cell.rows > 1:
                further.append((column, column + cell.columns, cell.rows))
            column += cell.columns
        yield places
        down = sorted((start, end, left - 1) for start, end, left in [*down, *further] if left > 1)[:MOST_ABOVE]


def _table(element: Element, out: _Lines) -> None:
    rows: list[list[Element]] = []
    waiting = element.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element) and child.hidden:
            continue
        if isinstance(child, Element) and child.tag in ("td", "th"):
            rows[-1].append(child)
        elif isinstance(child, Element) and (child.tag in TABLE_PARTS or child.around_cells):
            if child.tag == "tr":
                rows.append([])
            waiting.extend(reversed(child.children))
        else:  # captions, and text that stands outside the cells
            _walk(child, out)

    lines: list[list[tuple[int, str]] | list[str]] = []
    widths: dict[int, int] = {}
    for row, columns in zip(rows, _columns(rows), strict=True):
        cells = [_rendered(cell, out.tables + 1) for cell in row]
        if any(cell.blocks for cell in cells):
            lines.append([cell.text() for cell in cells])
            continue
        texts = [" ".join(cell.text().split()) for cell in cells]
        lines.append(list(zip(columns, texts, strict=True)))
        for cell, column, text in zip(row, columns, texts, strict=True):
            fits = cell.columns == 1 and len(text) <= WIDEST
            widths[column] = max(widths.get(column, 0), len(text) if fits else 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2

    for line in lines:
        if line and isinstance(line[0], str):
            for text in line:
                out.line(2)
                out.add(text, keep_space=True)
            out.line(2)
        elif line:
            parts, length = [], 0
            for column, text in line:
                gap = min(max(starts[column] - length, 2 if length else 0), FARTHEST)
                parts += [" " * gap, text]
                length += gap + len(text)
            out.line()
            out.add("".join(parts).rstrip(), keep_space=True)


def _walk(node: Element | str, out: _Lines) -> None:
    """Render ``node`` in document order; a stack instead of recursion bears any depth."""
    waiting: list[tuple[Element | str, int, Element | None]] = [(node, 0, None)]
    numbers: dict[int, int] = {}
    kept = lists = 0
    while waiting:
        item, closing, parent = waiting.pop()
        if isinstance(item, str):
            out.add(item, keep_space=kept > 0)
            continue
        breaks = 2 if item.tag in SPACED else 1 if item.tag in BLOCKS else 0
        if item.tag in ("ul", "ol") and parent is not None and parent.tag == "li":
            breaks = 1
        if closing:
            kept -= item.tag == "pre"
            lists -= item.tag in ("ul", "ol")
            out.line(breaks)
            continue
        if item.hidden:
            continue
        if item.tag == "br":
            out.parts.append("\n")
            out.breaks, out.space = min(2, out.breaks + 1), False
            continue
        out.line(breaks)
        if item.tag == "table" and out.tables < DEEPEST:
            _table(item, out)
            out.line(breaks)
            continue
        if item.tag == "li":
            number = numbers[id(parent)] = numbers.get(id(parent), parent.start - 1 if parent else 0) + 1
            mark = f"{number}. " if parent is not None and parent.tag == "ol" else "- "
            out.add("  " * (lists - 1) + mark, keep_space=True)
            out.breaks = 2  # a block inside the item starts beside its mark
        kept += item.tag == "pre"
        lists += item.tag in ("ul", "ol")
        waiting.append((item, 1, parent))
        waiting.extend((child, 0, item) for child in reversed(item.children))


def _rendered(element: Element, tables: int = 0) -> _Lines:
    """What is visible below ``element``, which stands inside so many ``tables``."""
    out = _Lines(tables)
    for child in element.children:
        _walk(child, out)
    return out


def visible_text(markup: str | None) -> str:
    """The visible text of a page; a null page has none."""
    return _rendered(parse(markup or "")).text()


def extract_text(pages: DataFrame, markup: str = "html", into: str = "text") -> DataFrame:
    """Add the column ``into`` with the visible text of every page."""
    hand_over(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(part: pd.Series) -> pd.Series:
        return part.map(visible_text, na_action=None).astype("object")

    return pages.withColumn(into, extracted(F.col(markup)))
