"""Parse rows from XML record lists and XML Spreadsheet 2003 workbooks.

Spark's XML source reads record by record with a fixed schema. It can neither reject a whole
file because of an error near its end nor handle element names that vary between files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, XMLPullParser
from xml.parsers import expat

from shelfwatch.sources.tasks.decoding import Decoder, iter_text_chunks

# (row number, column names, cell values in column order).
Row = tuple[int, list[str], list[str | None]]
# (1-based position, element) pairs.
IndexedElements = Iterable[tuple[int, Element]]

LAST_POSITION = 2**31 - 1
SPREADSHEET = "{urn:schemas-microsoft-com:office:spreadsheet}"
_ROW_PATH = [SPREADSHEET + name for name in ("Workbook", "Worksheet", "Table", "Row")]


def _iter_events(stream: BinaryIO) -> Iterator[tuple[str, Element]]:
    parser = XMLPullParser(("start", "end"))
    for chunk in iter_text_chunks(stream):
        parser.feed(chunk)
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


def _iter_elements(
    stream: BinaryIO, max_depth: int
) -> Iterator[tuple[list[str], Element]]:
    """Yield ``(tag path, element)`` as each element up to ``max_depth`` closes, then detach it to free memory."""
    ancestors: list[Element] = []
    for event, element in _iter_events(stream):
        if event == "start":
            ancestors.append(element)
            continue
        if len(ancestors) <= max_depth:
            yield [ancestor.tag for ancestor in ancestors], element
            if len(ancestors) > 1:
                ancestors[-2].remove(element)
        ancestors.pop()


def _element_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _read_records(_: IndexedElements, records: IndexedElements) -> Iterator[Row]:
    for row_no, record in records:
        yield row_no, [_local_name(field) for field in record], [
            _element_text(field) for field in record
        ]


def record_rows(stream: BinaryIO) -> Iterator[Row]:
    """Yield one row per ``record`` child of the root, with its child elements as columns."""
    records = (
        element
        for path, element in _iter_elements(stream, 2)
        if len(path) == 2 and _local_name(element) == "record"
    )
    return _read_records((), enumerate(records, start=1))


def _explicit_index(element: Element) -> str | None:
    return element.get(f"{SPREADSHEET}Index") or element.get("Index")


def index_elements(
    elements: Iterable[Element],
    get_explicit_index: Callable[[Element], str | None] = _explicit_index,
    offset: int = 0,
) -> IndexedElements:
    """Pair each element with its position, using its explicit index if it has one.

    Workbooks omit empty rows and cells, and give the next element an explicit index.
    """
    seen_positions, position = set(), offset
    for element in elements:
        position = int(get_explicit_index(element) or position + 1)
        if position in seen_positions or not 0 < position <= LAST_POSITION:
            raise ValueError(f"position {position} is taken twice or out of range")
        seen_positions.add(position)
        yield position, element


def _read_cells(row: Element) -> dict[int, str | None]:
    cells = dict(index_elements(row.findall(f"{SPREADSHEET}Cell")))
    return {
        position: _element_text(cells[position].find(f"{SPREADSHEET}Data"))
        for position in sorted(cells)
    }


def _iter_first_sheet_rows(stream: BinaryIO) -> Iterator[Element]:
    for path, element in _iter_elements(stream, len(_ROW_PATH)):
        if path == _ROW_PATH:
            yield element
        elif path == _ROW_PATH[:2]:
            return
    raise ValueError("not a workbook with a worksheet")


def _read_sheet(head: IndexedElements, rows: IndexedElements) -> Iterator[Row]:
    header = next((_read_cells(row) for position, row in head if position == 1), {})
    column_names = [name or "" for name in header.values()]
    for position, row in rows:
        if position > 1:
            cells = _read_cells(row)
            yield position - 1, column_names, [cells.get(column) for column in header]


def worksheet_rows(stream: BinaryIO) -> Iterator[Row]:
    """Yield the data rows of the first worksheet, using row 1 as the header."""
    validator = expat.ParserCreate("utf-8", "}")
    for chunk in iter_text_chunks(stream):
        validator.Parse(chunk)
    validator.Parse("", True)
    yield from _read_sheet(
        index_elements(_iter_first_sheet_rows(stream)),
        index_elements(_iter_first_sheet_rows(stream)),
    )


def _find_records(root: Element) -> tuple[list[Element], bool]:
    return [child for child in root if _local_name(child) == "record"], False


def _find_sheet_rows(root: Element) -> tuple[list[Element], bool]:
    workbook_tag, worksheet_tag, *row_subpath = _ROW_PATH
    if root.tag != workbook_tag or (sheet := root.find(worksheet_tag)) is None:
        raise ValueError("not a workbook with a worksheet")
    return sheet.findall("/".join(row_subpath)), sheet is not root[-1]


class Dialect(NamedTuple):
    """Describes how to locate and parse the rows of an XML format.

    ``stream_rows`` reads a whole file. For a fragment, ``find_rows`` returns the row elements under its root and
    whether their table has ended, and ``read_rows`` parses them, given the file's first row.
    """

    row_name: str
    row_depth: int
    stream_rows: Decoder
    find_rows: Callable[[Element], tuple[list[Element], bool]]
    read_rows: Callable[[IndexedElements, IndexedElements], Iterator[Row]]
    stated_position: Callable[[Element], str | None]


RECORD_LIST = Dialect(
    "record", 2, record_rows, _find_records, _read_records, lambda _: None
)
WORKBOOK = Dialect(
    "Row",
    len(_ROW_PATH),
    worksheet_rows,
    _find_sheet_rows,
    _read_sheet,
    _explicit_index,
)
