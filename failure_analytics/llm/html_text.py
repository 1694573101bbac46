"""Visible text of web pages, laid out as a browser would show it.

A small tree builder adds the end tags that pages may leave out. The tree is
then rendered: hidden elements are skipped, blocks stand on lines of their own,
list items get their marks and indentation, and the cells of a table are
aligned in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, tags (quotes count only after "=") and declarations. No part gives back
# what it has taken, and an unclosed one runs to the end, so scanning takes linear time.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]*+))?+""")
NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
MOST_SPANNED = 1000  # columns or rows that one cell can span
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noframes noembed xmp".split())
# Elements that show no text of their own.
NOT_SHOWN = frozenset("head title script style template noframes noembed iframe datalist object video audio canvas".split())
# Elements that may stand in a head; any other, or a text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head html".split())
# Within drawings and formulas: elements that are not shown, and page elements that end the drawing or formula.
NOT_DRAWN = NOT_SHOWN | frozenset(
    "desc metadata defs symbol clippath mask marker pattern lineargradient radialgradient filter annotation annotation-xml mphantom".split()
)
NOT_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
# What an element's content is, by what the element stands in; elements not named here pass on what they stand in.
CONTENT = {
    "page": {"svg": "drawing", "math": "formula"},
    "drawing": {"text": "label", "foreignobject": "page"},
    "label": {},
    "formula": dict.fromkeys("mi mo mn ms mtext".split(), "page"),
}
# Blocks with a blank line around them, and blocks on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav aside header footer main address form fieldset li dt dd tr caption figcaption hr "
    "details summary legend center menu dir option".split()
)
# A start tag ends the open elements named here, looked for no further out than the limits after them.
CELL_LIMIT = frozenset(["table"])
LIST_LIMIT = frozenset("ul ol menu dir table td th".split())
IMPLIED_END = {
    "li": (frozenset(["li"]), LIST_LIMIT),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "td": (frozenset(["td", "th"]), CELL_LIMIT | {"tr"}),
    "th": (frozenset(["td", "th"]), CELL_LIMIT | {"tr"}),
    "tr": (frozenset(["tr", "caption"]), CELL_LIMIT),
    "tbody": (frozenset(["tbody", "thead", "tfoot", "caption"]), CELL_LIMIT),
    "thead": (frozenset(["tbody", "thead", "tfoot", "caption"]), CELL_LIMIT),
    "tfoot": (frozenset(["tbody", "thead", "tfoot", "caption"]), CELL_LIMIT),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "body": (frozenset(["head"]), frozenset()),
}
P_LIMIT = frozenset("button table td th caption object template foreignobject mi mo mn ms mtext".split())


class Node:
    __slots__ = ("children", "columns", "content", "hidden", "label", "rows", "tag", "visible")

    def __init__(self, tag: str, attributes: str = "", within: str = "page"):
        self.tag = tag
        self.content = CONTENT[within].get(tag, within)
        self.label = within == "drawing" and self.content == "label"
        self.children: list[Node | str] = []
        self.hidden = tag in (NOT_SHOWN if within == "page" else NOT_DRAWN)
        self.visible: bool | None = None  # None: as the element around it
        self.columns = self.rows = 1
        if attributes and not self.hidden:
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        """What hides the element, and how many columns and rows a cell spans."""
        found: dict[str, str] = {}
        for name, value in ATTRIBUTE.findall(attributes):
            found.setdefault(name.lower(), value.strip("\"'"))  # the first of a name counts
        style = unescape(found.get("style", ""))
        self.hidden = "hidden" in found or bool(NO_DISPLAY.search(style))
        if shown := VISIBILITY.findall(style):
            self.visible = shown[-1].lower() == "visible"
        if self.tag in ("td", "th"):
            span = lambda name: min(max(int(n), 1), MOST_SPANNED) if (n := found.get(name, "")[:9]).isdecimal() else 1
            self.columns, self.rows = span("colspan"), span("rowspan")


def self_closed(attributes: str) -> bool:
    """Whether a tag ends in a slash that is not part of an attribute's value."""
    if not attributes.endswith("/"):
        return False
    _, equals, value = QUOTED.sub('""', attributes).rpartition("=")
    return not equals or value.lstrip().startswith('"') or len(value.split()) > 1


def build_tree(html: str) -> Node:
    """The element tree of a page; any input gives a tree."""
    root = Node("html")
    open_ = [root]
    depths = defaultdict(list)  # where the open elements of each name stand
    at = 0

    def end(depth: int) -> None:
        """End all elements from this depth on."""
        while len(open_) > depth:
            depths[open_.pop().tag].pop()

    def innermost(tags: frozenset) -> int:
        return max((depths[tag][-1] for tag in tags if depths.get(tag)), default=0)

    def close(tags: frozenset, limit: frozenset) -> None:
        """End the innermost open element of these names within the limits."""
        depth = innermost(tags)
        if depth and depth >= innermost(limit):
            end(depth)

    def end_head() -> None:
        """End a head that is open at this place, also from within its noscript."""
        depth = len(open_) - 1
        if open_[depth].tag == "noscript":
            depth -= 1
        if open_[depth].tag == "head":
            end(depth)

    def add_text(text: str) -> None:
        if open_[-1].tag in ("head", "noscript") and text.strip():
            end_head()
        if open_[-1].content != "drawing":  # a drawing shows the text of its labels only
            open_[-1].children.append(unescape(text))

    while found := TOKEN.search(html, at):
        if found.start() > at:
            add_text(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close(frozenset([tag]), CELL_LIMIT if tag not in ("table", "body", "html") else frozenset())
            continue
        if tag == "html" or tag == "head" and len(open_) > 1:
            continue
        if tag not in IN_HEAD:
            end_head()
        if tag in NOT_FOREIGN:
            while open_[-1].content != "page":
                end(len(open_) - 1)
        within = open_[-1].content
        if within == "page":
            if tag in BLOCKS and open_[-1].tag != "html":
                close(frozenset(["p"]), P_LIMIT)
            if tag in IMPLIED_END:
                close(*IMPLIED_END[tag])
        node = Node(tag, found[3], within)
        open_[-1].children.append(node)
        if (within != "page" or tag in ("svg", "math")) and self_closed(found[3]):
            continue
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}[\\s/>]", re.I).search(html, at)
            text = html[at : stop.start() if stop else len(html)]
            node.children.append(unescape(text) if tag == "textarea" else text)
            at = html.find(">", stop.start()) + 1 or len(html) if stop else len(html)
        elif tag not in VOID:
            depths[tag].append(len(open_))
            open_.append(node)
    add_text(html[at:])
    return root


class Flow:
    """Lines of text with collapsed white space; gaps between blocks never add up."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap = 0
        self.space = False

    def write(self, text: str, kept: bool = False) -> None:
        if kept:
            if text:
                self._start()
                self.parts.append(text)
            return
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        if self.gap or not self.parts:
            self._start()
        elif self.space or text[0].isspace():
            self.parts.append(" ")
        self.parts.append(" ".join(words))
        self.space = text[-1].isspace()

    def _start(self) -> None:
        if self.parts:
            self.parts.append("\n" * self.gap)
        self.gap, self.space = 0, False

    def block(self, lines: int) -> None:
        self.gap = max(self.gap, lines)

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Rows of cells; columns that a cell above still covers stay empty."""

    def __init__(self):
        self.rows: list[list[str]] = []
        self.covered: dict[int, int] = {}  # column: rows that are still covered

    def start_row(self) -> None:
        if self.rows:
            self._skip(max(self.covered, default=-1) + 1)
        self.rows.append([])

    def _skip(self, upto: int | None = None) -> None:
        """Leave out covered columns: those that come next, or all before ``upto``."""
        row = self.rows[-1]
        while len(row) < upto if upto is not None else self.covered.get(len(row)):
            if self.covered.get(len(row)):
                self.covered[len(row)] -= 1
                if not self.covered[len(row)]:
                    del self.covered[len(row)]
            row.append("")

    def add(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.start_row()
        self._skip()
        row = self.rows[-1]
        if rows > 1:
            self.covered |= dict.fromkeys(range(len(row), len(row) + columns), rows - 1)
        row += [text] + [""] * (columns - 1)


def align(rows: list[list[str]]) -> str:
    """Rows of cells as lines with aligned columns; a cell may have several lines."""
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths: list[int] = []
    for row in cells:
        for i, lines in enumerate(row):
            if i == len(widths):
                widths.append(0)
            widths[i] = max(widths[i], *map(len, lines))
    out = []
    for row in cells:
        for k in range(max(map(len, row))):
            out.append("  ".join((lines[k] if k < len(lines) else "").ljust(w) for lines, w in zip(row, widths)).rstrip())
    return "\n".join(out)


def render(root: Node) -> str:
    """All visible text below a node."""
    flows, tables, lists = [Flow()], [], []
    pre = 0
    visible = [True]
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if visible[-1]:
                flows[-1].write(node, pre > 0)
            continue
        tag = node.tag
        if node.hidden:
            continue
        if node.label:  # labels stand apart
            flows[-1].space = True
        cell = tag in ("td", "th") and bool(tables)
        if not leaving:
            visible.append(visible[-1] if node.visible is None else node.visible)
            if tag == "br":
                flows[-1].gap += 1
            elif tag in BLOCKS and not cell:
                flows[-1].block(1 + (tag in SPACED and not (lists and tag in ("ul", "ol", "p"))))
            if tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].start_row()
            elif tag in ("ul", "ol", "menu", "dir"):
                lists.append(0 if tag == "ol" else None)
            elif tag == "pre":
                pre += 1
            if cell or tag == "li" or tag == "table":
                flows.append(Flow())
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        visible.pop()
        if cell or tag == "li" or tag == "table":
            text = flows.pop().text()
            if cell:
                tables[-1].add(text, node.columns, node.rows)
            elif tag == "table":
                table = align(tables.pop().rows)
                flows[-1].write("\n".join(filter(None, (text, table))), True)
            elif text:
                mark = "- "
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                    mark = f"{lists[-1]}. "
                flows[-1].write(mark + text.replace("\n", "\n" + " " * len(mark)), True)
        if tag in ("ul", "ol", "menu", "dir"):
            lists.pop()
        elif tag == "pre":
            pre -= 1
        if tag in BLOCKS and not cell:
            flows[-1].block(1 + (tag in SPACED and not (lists and tag in ("ul", "ol", "p"))))
    return flows[0].text()


def page_text(html: str | None) -> str:
    return render(build_tree(html or ""))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the visible text of the whole ``html``; null and empty pages have an empty text.

    All other columns are kept; an existing ``text`` is replaced.
    """
    kept = pages.drop("text")
    names = kept.columns

    def convert(batches):
        for batch in batches:
            texts = pa.array([page_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in names} | {"text": texts})

    return kept.mapInArrow(convert, kept.withColumn("text", F.lit("")).schema)
