"""Per-file decoders that turn one report file into positional sheet rows.

Two layouts arrive as report files: an HTML page holding a table (saved with an .xls name)
and an .xlsx workbook. Both decoders return (rows, error): rows is a list of (row_no, cells)
with 1-based sheet rows and one text-or-None entry per column, error is None or a reason.
They run inside Spark tasks, one file at a time; only the standard library is used.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree

SHEET_COLUMNS, SHEET_ROWS = 16_384, 1_048_576  # the most a worksheet can have
ZIP_SIGNATURE = b"PK\x03\x04"

# Banner above an exported table; the whole match is kept as the stamp text.
BANNER = re.compile(r"Data Tanggal\s*:\s*([0-9:\-\s]+)")

_VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
    "param", "source", "track", "wbr",
})
_HIDDEN_TEXT = frozenset({"script", "style", "template"})


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder(HTMLParser):
    """Builds a plain element tree; an end tag closes the nearest open element of its name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in _VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _iter_nodes(node: _Node):
    """Elements below node in document order (pre-order), node itself excluded."""
    pending = list(reversed(node.children))
    while pending:
        item = pending.pop()
        if isinstance(item, _Node):
            yield item
            pending.extend(reversed(item.children))


def _strings(node: _Node):
    pending = list(reversed(node.children))
    while pending:
        item = pending.pop()
        if isinstance(item, str):
            yield item
        elif item.tag not in _HIDDEN_TEXT:
            pending.extend(reversed(item.children))


def _text(node: _Node, sep: str) -> str:
    return sep.join(s.strip() for s in _strings(node) if s.strip())


class SheetError(ValueError):
    """A table that can't be laid out as a sheet."""


def _spans(cell: _Node) -> tuple[int, int]:
    """How many columns and rows a cell takes."""
    found = []
    for name in ("colspan", "rowspan"):
        try:
            found.append(int(cell.attrs.get(name, 1)))
        except (TypeError, ValueError):
            raise SheetError("span is not an integer") from None
    if min(found) < 1 < max(found):
        raise SheetError("span is not positive")
    return found[0], found[1]


class _TableLayout:
    """Places the cells of a table row by row.

    All it keeps from one row to the next is, for each column that a span reaches down into, how
    many rows the span still covers there.
    """

    def __init__(self):
        self.reserved: dict[int, int] = {}
        self.width = 0

    def place(self, cells: list[_Node]) -> dict[int, str]:
        """The next row's texts by column."""
        texts, below, column = {}, {}, 1
        for cell in cells:
            across, down = _spans(cell)
            while column in self.reserved:
                column += 1
            self.width = max(self.width, column, column + across - 1)
            if self.width > SHEET_COLUMNS or column < 1:
                raise SheetError("span leaves the sheet")
            texts[column] = _text(cell, "")
            if down > 1:
                below.update(dict.fromkeys(range(column, column + across), down - 1))
            column += across
        for taken, rows in self.reserved.items():
            if rows - 1 > below.get(taken, 0):
                below[taken] = rows - 1
        self.reserved = below
        return texts


def html_sheet_rows(content: bytes):
    """Lay out the first table of an HTML export as spreadsheet rows.

    The page is decoded as UTF-8 with invalid bytes dropped. A 'Data Tanggal : ...' banner
    found in the page text goes to row 1, column 1, and the table then starts on row 3. A cell
    goes to the next column that no span from above covers; its text stands in the top left of
    the columns and rows it takes, and covered or unwritten cells are None. A table that is
    wider than a sheet can be gives no rows.
    """
    builder = _TreeBuilder()
    builder.feed(content.decode("utf-8", errors="ignore"))
    builder.close()
    table = next((n for n in _iter_nodes(builder.root) if n.tag == "table"), None)
    if table is None:
        return [], "no table found"
    banner = BANNER.search(_text(builder.root, "\n"))
    sheet = [{1: banner.group(0)}, {}] if banner else []
    layout = _TableLayout()
    try:
        lines = [layout.place([c for c in _iter_nodes(line) if c.tag in ("td", "th")])
                 for line in _iter_nodes(table) if line.tag == "tr"]
    except SheetError as error:
        return [], str(error)
    if not lines:
        sheet = sheet[:1]
    columns = range(1, max(layout.width, 1 if banner else 0) + 1)
    return [(k, [texts.get(c) for c in columns]) for k, texts in enumerate(sheet + lines, 1)], None


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(elem, name: str):
    return [c for c in elem if _local(c.tag) == name]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n


def _row_index(ref: str) -> int | None:
    digits = "".join(ch for ch in ref if ch.isdigit())
    return int(digits) if digits else None


def _rich_text(elem) -> str:
    """Text of a shared or inline string: its <t>, or its runs' <t>, phonetic runs skipped."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in _children(child, "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheets = [s for el in _children(workbook, "sheets") for s in _children(el, "sheet")]
    if not sheets:
        raise KeyError("workbook lists no sheet")
    rel_id = next((v for k, v in sheets[0].attrib.items() if _local(k) == "id"), None)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next((r.get("Target") for r in rels if r.get("Id") == rel_id), None)
    if target is None:
        raise KeyError("first sheet has no part")
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def xlsx_sheet_rows(content: bytes):
    """Rows of the first worksheet of a workbook, as text cells by column position.

    A string cell gives its text, any other cell the text of its stored value ('12', '12.5');
    absent cells are None. Rows run from 1 to the last row holding a value, empty rows
    included, and every row has one entry per column up to the last column holding a value.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = set(z.namelist())
            shared = []
            if "xl/sharedStrings.xml" in names:
                sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [_rich_text(si) for si in _children(sst, "si")]
            sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    except Exception as exc:  # damage shows in many ways: archive, compression, encryption, XML
        return [], f"unreadable workbook: {type(exc).__name__}"
    values: dict[tuple[int, int], str] = {}
    row_no = 0
    for data in _children(sheet, "sheetData"):
        for row in _children(data, "row"):
            r = row.get("r")
            row_no = int(r) if r and r.isdigit() else row_no + 1
            col = 0
            for c in _children(row, "c"):
                ref = c.get("r")
                col = _column_index(ref) if ref else col + 1
                if ref and _row_index(ref):
                    row_no_cell = _row_index(ref)
                else:
                    row_no_cell = row_no
                kind = c.get("t", "n")
                v = next((x.text for x in _children(c, "v")), None)
                if kind == "inlineStr":
                    inline = _children(c, "is")
                    text = _rich_text(inline[0]) if inline else None
                elif kind == "s":
                    try:
                        text = shared[int(v)] if v is not None else None
                    except (ValueError, IndexError):
                        return [], "shared string index out of range"
                else:
                    text = v
                if text is not None:
                    if not (1 <= row_no_cell <= SHEET_ROWS and 1 <= col <= SHEET_COLUMNS):
                        return [], "a cell lies outside the sheet"
                    values[(row_no_cell, col)] = text
    if not values:
        return [], None
    height = max(r for r, _ in values)
    width = max(c for _, c in values)
    filled, empty = {r for r, _ in values}, [None] * width  # rows without values share one list
    rows = [(r, [values.get((r, c)) for c in range(1, width + 1)] if r in filled else empty)
            for r in range(1, height + 1)]
    return rows, None


def decode_report_file(path: str, content: bytes):
    """(format, rows, error) of one report file: a workbook if it is a ZIP archive, else HTML."""
    if content is None:
        return None, [], "file has no content"
    fmt, decode = ("xlsx", xlsx_sheet_rows) if bytes(content[:4]) == ZIP_SIGNATURE else (
        "html", html_sheet_rows)
    try:
        rows, error = decode(content)
    except Exception as exc:  # a malformed file fails alone
        rows, error = [], f"unreadable file: {type(exc).__name__}"
    if error is None and not rows:
        error = "no sheet rows"
    return fmt, rows, error
