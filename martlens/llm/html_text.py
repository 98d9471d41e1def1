"""Visible text of web pages, laid out roughly as a browser shows it.

Tags build a tree with the end tags that HTML lets authors omit.  An element is rendered
when it closes: inline text joins its parent's line, blocks stand on lines of their own,
list items get their marker and indentation, and the cells of a table are padded so that
its columns line up, cells that span columns or rows included.  Where the last column would start
beyond ``WIDEST`` characters, as in tables that lay out a page, nothing is padded: cells of one line
share their row's line, others follow one another.  So the text stays in proportion to the page.
What a browser hides leaves no text; style sheets count for the elements after them.  Elements
wait on a stack, so the depth of a page is limited by memory alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martlens.llm.page_styles import StyleSheets
from martlens.sources.lake import join

# A table is lined up if its last column starts within this many characters.
WIDEST = 160
# Columns up to which cells from rows above are taken into account.
MOST_COLUMNS = 1000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("annotation annotation-xml audio canvas datalist head iframe noscript object script style template title video".split())
# What drawings only describe or define, and elements that show their children but no text of their own.
HIDDEN_IN_SVG = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
SILENT = frozenset(("g", "optgroup", "select", "svg"))
# HTML ignores the slash of a tag like <b/>; drawings and formulas do not, but for the HTML within them.
FOREIGN = frozenset(("svg", "math"))
HTML_WITHIN = frozenset("foreignobject desc title annotation-xml mi mn mo ms mtext".split())
MATH_TOKENS = frozenset("mi mn mo ms mtext".split())
# Signs between the parts of a formula that stand above, below or beside each other.
MATH_SIGNS = {"mfrac": "/", "msup": "^", "msub": "_", "msubsup": "_^", "mover": "^", "munder": "_", "munderover": "_^"}
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
PLAIN = frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html "
    "legend li main menu nav search section summary".split()
)
BLOCKS = SPACED | PLAIN

# An opening tag ends these open elements, as far up as the elements that contain them.
_LISTS, _TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "td", "th"))
_GROUPS = frozenset(("thead", "tbody", "tfoot", "caption", "colgroup"))
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), _LISTS),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (_CELLS, _TABLE),
    "th": (_CELLS, _TABLE),
    "tr": (_ROWS | {"caption", "colgroup"}, _TABLE),
    "thead": (_GROUPS | _ROWS, _TABLE),
    "tbody": (_GROUPS | _ROWS, _TABLE),
    "tfoot": (_GROUPS | _ROWS, _TABLE),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
}
# Any other tag, and any text, directly in an open head ends it.
_HEAD = frozenset(("head",))
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# An open paragraph ends where a block begins, unless one of these lies between.
_PARAGRAPH = frozenset(("p",))
_KEEPS_PARAGRAPH = frozenset(("td", "th", "caption", "button", "object"))

_SPACE = re.compile(r"[ \t\n\r\f]+")
_WHOLE_NUMBER = re.compile(r"\s*([+-]?\d{1,9})(?!\d)")


@dataclass
class Block:
    """Finished lines; ``spaced`` asks for an empty line around them."""

    lines: list[str]
    spaced: bool = False


@dataclass
class Cell:
    """Lines of a table cell, and the columns and rows that it spans."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


@dataclass
class Row:
    """Cells of a table row."""

    cells: list[Cell] = field(default_factory=list)


class Break:
    """A forced line break."""


@dataclass
class Option:
    """An entry of a selection list, or the label of a group of them."""

    text: str
    given: dict[str, str | None]


@dataclass
class Element:
    tag: str
    hidden: bool = False
    items: int = 0
    parts: list = field(default_factory=list)  # str, Break, Block, Row or, within a row, Cell
    given: dict[str, str | None] = field(default_factory=dict)  # attributes, kept for selection lists and cells only


def lay_out(parts: list, keep_space: bool = False) -> list[str]:
    """Lines of mixed inline text and blocks."""
    lines: list[str] = []
    inline: list[str] = []
    gap = False

    def flush() -> None:
        nonlocal gap
        if inline:
            text = "".join(inline)
            found = text.split("\n") if keep_space else [_SPACE.sub(" ", text).strip(" ")]
            if any(found):
                add(found, False)
            inline.clear()

    def add(found: list[str], spaced: bool) -> None:
        nonlocal gap
        if lines and (gap or spaced):
            lines.append("")
        lines.extend(found)
        gap = spaced

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
        elif isinstance(part, Break):
            flush()
        else:
            flush()
            found, spaced = (part.lines, part.spaced) if isinstance(part, Block) else (align([part]), False)
            if found:
                add(found, spaced)
    flush()
    return lines


def whole_number(text: str | None, default: int) -> int:
    """The whole number that an attribute starts with."""
    found = _WHOLE_NUMBER.match(text or "")
    return int(found[1]) if found else default


def columns_of(rows: list[Row]) -> list[list[int]]:
    """The column in which each cell starts, past cells that reach down from rows above."""
    taken: dict[int, tuple[int, int]] = {}  # first column: the one after the cell, the row after it
    starts = []
    for number, row in enumerate(rows):
        column, found = 0, []
        for cell in row.cells:
            while column < MOST_COLUMNS and column in taken and taken[column][1] > number:
                column = taken[column][0]
            found.append(column)
            if cell.rows > 1:
                taken[column] = (column + cell.columns, number + cell.rows)
            column += cell.columns
        starts.append(found)
    return starts


def align(rows: list[Row]) -> list[str]:
    """Table rows as lines, each cell starting where its column does, unless that takes too much room."""
    starts = columns_of(rows)
    # Columns in which no cell starts take no room.
    place = {column: i for i, column in enumerate(sorted({column for found in starts for column in found}))}
    widths, spanning = [0] * len(place), []
    for row, found in zip(rows, starts):
        for i, (cell, column) in enumerate(zip(row.cells, found)):
            width = max(map(len, cell.lines), default=0)
            following = place[found[i + 1]] if i + 1 < len(found) else len(place)
            if following - place[column] == 1 or cell.columns == 1:
                widths[place[column]] = max(widths[place[column]], width)
            elif following < len(place):
                spanning.append((place[column], following, width))
    if sum(widths[:-1]) + 2 * len(widths) > WIDEST + 2:
        return unaligned(rows)
    for first, following, width in spanning:
        widths[following - 1] += max(0, width - sum(widths[first:following]) - 2 * (following - first - 1))
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width + 2)
    if len(widths) > 1 and offsets[-2] > WIDEST:
        return unaligned(rows)
    lines = []
    for row, found in zip(rows, starts):
        for i in range(max((len(cell.lines) for cell in row.cells), default=0)):
            line = ""
            for cell, column in zip(row.cells, found):
                if i < len(cell.lines) and cell.lines[i]:
                    line = line.ljust(offsets[place[column]]) + cell.lines[i]
            lines.append(line.rstrip())
    return lines


def unaligned(rows: list[Row]) -> list[str]:
    """Table rows without padding: one-line cells on one line, others one after another."""
    lines: list[str] = []
    for row in rows:
        if all(len(cell.lines) < 2 for cell in row.cells):
            lines.extend(filter(None, ["  ".join(cell.lines[0] for cell in row.cells if cell.lines)]))
        else:
            for cell in row.cells:
                lines.extend(cell.lines)
    return lines


def shown_options(select: Element) -> list[str]:
    """The chosen option of a selection list, or all where the list stands open."""
    options = [part for part in select.parts if isinstance(part, Option)]
    size = (select.given.get("size") or "").strip()
    if "multiple" in select.given or (size.isdecimal() and int(size) > 1):
        return [option.text for option in options if "hidden" not in option.given]
    chosen = [option for option in options if "selected" in option.given][-1:]
    return [option.text for option in chosen or [option for option in options if "disabled" not in option.given][:1]]


class PageRenderer(HTMLParser):
    """Feeds a page's tags into a stack of open elements and renders those that close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [Element("")]
        self._count: dict[str, int] = {}
        self._styles = StyleSheets()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self._open[-1].tag == "head" and tag not in IN_HEAD):
            self._end_open(_HEAD, frozenset())
        if tag in IMPLIED_ENDS:
            self._end_open(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._end_open(_PARAGRAPH, _KEEPS_PARAGRAPH)
        parent = self._open[-1]
        if tag == "br":
            parent.parts.append(Break())
        elif tag == "hr":
            parent.parts.append(Block([], True))
        if tag in VOID:
            return
        given = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in given or self._styles.hide(tag, given)
        if tag in HIDDEN_IN_SVG and self._count.get("svg"):
            hidden = True
        if tag == "option":
            hidden = False  # a closed list shows its chosen option even so
        self._open.append(Element(tag, parent.hidden or hidden))
        if tag in ("select", "option") or tag in _CELLS:
            self._open[-1].given = given
        elif tag == "ol":
            self._open[-1].items = whole_number(given.get("start"), 1) - 1
        elif tag == "li" and "value" in given:
            parent.items = whole_number(given["value"], parent.items + 1) - 1
        elif tag == "optgroup" and parent.tag == "select":
            parent.parts.append(Option(given.get("label") or "", {"disabled": None}))
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closed = tag not in VOID and (tag in FOREIGN or self._in_foreign())
        self.handle_starttag(tag, attrs)
        if closed:
            self._close()

    def _in_foreign(self) -> bool:
        if not any(self._count.get(tag) for tag in FOREIGN):
            return False
        return next(e.tag for e in reversed(self._open) if e.tag in FOREIGN or e.tag in HTML_WITHIN) in FOREIGN

    def handle_endtag(self, tag: str) -> None:
        if self._count.get(tag):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._end_open(_HEAD, frozenset())
        element = self._open[-1]
        if element.tag == "style":
            self._styles.read(data)
        if element.hidden or element.tag in SILENT:
            return
        if self._count.get("math") and not data.strip() and self._in_foreign():
            return  # formulas have their own spacing
        element.parts.append(data)

    def _end_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` below the nearest one of ``within``."""
        if not any(self._count.get(tag) for tag in tags):
            return
        outermost = None
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in within:
                break
            if self._open[depth].tag in tags:
                outermost = depth
        while outermost is not None and len(self._open) > outermost:
            self._close()

    def _close(self) -> str:
        """Render the innermost open element into its parent."""
        element = self._open.pop()
        self._count[element.tag] -= 1
        if not element.hidden:
            self._render(element, self._open[-1])
        return element.tag

    def _render(self, element: Element, parent: Element) -> None:
        tag, parts = element.tag, element.parts
        if tag in _CELLS:
            columns, rows = (whole_number(element.given.get(name), 1) for name in ("colspan", "rowspan"))
            # A row span of 0 reaches to the table's end.
            cell = Cell(lay_out(parts), min(max(columns, 1), MOST_COLUMNS), rows if rows > 0 else 1 if rows else 65534)
            parent.parts.append(cell if parent.tag == "tr" else Row([cell]))
        elif tag == "tr":
            cells = [part for part in parts if isinstance(part, Cell)]
            rest = [part for part in parts if not isinstance(part, Cell)]
            parent.parts.extend([*rest, Row(cells)])
        elif tag == "table":
            rows = [part for part in parts if isinstance(part, Row)]
            rest = lay_out([part for part in parts if not isinstance(part, Row)])
            parent.parts.append(Block(rest + align(rows), True))
        elif tag == "li":
            parent.items += 1
            marker = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = lay_out(parts)
            indent = " " * len(marker)
            parent.parts.append(Block([marker + lines[0]] + [line and indent + line for line in lines[1:]] if lines else []))
        elif tag == "option" and self._count.get("select"):
            select = next(e for e in reversed(self._open) if e.tag == "select")
            select.parts.append(Option(element.given.get("label") or " ".join(lay_out(parts)), element.given))
        elif tag == "select":
            shown = shown_options(element)
            parent.parts.extend([Block([text]) for text in shown] if len(shown) > 1 else shown)
        elif parent.tag in MATH_SIGNS:
            # Parts of several signs are bracketed, so that it stays clear what belongs together.
            text = " ".join(lay_out(parts))
            several = tag not in MATH_TOKENS and len(text) > 1
            sign = MATH_SIGNS[parent.tag][parent.items - 1 : parent.items] if parent.items else ""
            parent.parts.append(sign + (f"({text})" if several else text))
            parent.items += 1
        elif tag == "mtd" or (tag == "text" and self._count.get("svg")):
            parent.parts.extend([" ", *parts, " "])
        elif tag in ("dd", "blockquote"):
            parent.parts.append(Block([line and "  " + line for line in lay_out(parts)], tag in SPACED))
        elif tag in BLOCKS:
            nested = tag in _LISTS and parent.tag == "li"
            parent.parts.append(Block(lay_out(parts, keep_space=tag == "pre"), tag in SPACED and not nested))
        elif not parent.parts:
            parent.parts = parts
        else:
            parent.parts.extend(parts)

    def text(self) -> str:
        """End the page and return its lines."""
        self.close()
        while len(self._open) > 1:
            self._close()
        return "\n".join(lay_out(self._open[0].parts))


def page_text(html: str) -> str:
    """All visible text of a page."""
    renderer = PageRenderer()
    renderer.feed(html)
    return renderer.text()


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([page_text(html.as_py() or "") for html in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page, repeated rows included.

    Null and empty pages, and pages with nothing to see, have an empty text.  Broken markup
    is read as far as it goes.  Other columns play no part.
    """
    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    chosen = pages.select(*(pages[name].alias(name) for name in ("page_id", "url", "html")))
    return chosen.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def corpus_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visible text of the whole ``pages`` table."""
    return extract_pages(spark.read.parquet(join(source_dir, "pages.parquet")))
