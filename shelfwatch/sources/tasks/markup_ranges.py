"""Read a large XML record list or workbook in fragments split at row boundaries.

Split points are found heuristically, from the bytes after a range boundary. Each fragment is parsed wrapped in the
file's prefix (everything before the second row) and the matching closing tags. The first fragment starts at a real
row boundary, and a fragment that is well-formed when wrapped also ends at one. So if all fragments parse, every
split point is correct.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, fromstring
from xml.parsers import expat

from shelfwatch.sources.tasks.markup import Dialect, index_elements
from shelfwatch.sources.tasks.ranges import read_bytes

# Maximum lookahead for a row, from the start of the file or a range boundary. This bounds the fragment size.
REACH_BYTES = 1 << 20

_HEAD_CHUNK_BYTES = 4 << 10
_UNPARSED = rb"(?s:<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:]]>|\Z))"
_UNPARSED_EDGE = rb"<!--|<!\[CDATA\[|(?P<closes>-->|]]>)"


def _locate_second_row(
    dialect: Dialect, stream: BinaryIO, size: int
) -> tuple[int, list[bytes]]:
    """Return the second row's byte offset and its tag path from the root, with tags as written in the file."""
    parser = expat.ParserCreate("utf-8")
    path = []
    row_starts = []

    def handle_start_element(tag: str, _: dict) -> None:
        path.append(tag.encode())
        if (
            len(path) == dialect.row_depth
            and tag.rpartition(":")[2] == dialect.row_name
        ):
            row_starts.append((parser.CurrentByteIndex, path.copy()))

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: path.pop(),
    )
    for offset in range(0, min(size, REACH_BYTES), _HEAD_CHUNK_BYTES):
        parser.Parse(read_bytes(stream, offset, min(offset + _HEAD_CHUNK_BYTES, size)))
        if len(row_starts) > 1:
            return row_starts[1]
    raise ValueError("no two rows near the start")


class _FragmentReader:
    """Parses a range of rows from an open file by wrapping it into a standalone XML document."""

    def __init__(self, dialect: Dialect, stream: BinaryIO, size: int):
        self._dialect = dialect
        self._stream = stream
        self._size = size
        self._first_cut, (root_tag, *self._containers, self._row_tag) = (
            _locate_second_row(dialect, stream, size)
        )
        self._opening = read_bytes(stream, 0, self._first_cut)
        self._closing = b"".join(
            b"</%s>" % tag for tag in reversed([root_tag, *self._containers])
        )
        self.head = list(
            index_elements(
                self._parse(self._opening + self._closing)[0], dialect.stated_position
            )
        )

    def _parse(self, document: bytes) -> tuple[list[Element], bool]:
        if any(
            re.search(rb"<%s\s[^<]*xmlns" % re.escape(tag), document)
            for tag in self._containers
        ):
            raise ValueError("a prefix may mean something else in the next piece")
        return self._dialect.find_rows(fromstring(document.decode("utf-8-sig")))

    def cut_after(self, offset: int) -> int:
        """Return the first likely row start at or after ``offset``, outside comments and CDATA, or the file size."""
        if offset <= self._first_cut:
            return self._first_cut
        lookahead = read_bytes(
            self._stream, offset, min(offset + REACH_BYTES, self._size)
        )
        delimiter = re.search(_UNPARSED_EDGE, lookahead)
        tag_pattern = re.compile(
            rb"%s|(?P<row><%s[\s/>])" % (_UNPARSED, re.escape(self._row_tag))
        )
        for match in tag_pattern.finditer(
            lookahead, delimiter.end() if delimiter and delimiter["closes"] else 0
        ):
            if match["row"]:
                return offset + match.start()
        if offset + len(lookahead) < self._size:
            raise ValueError("no row within reach")
        return self._size

    def rows_between(self, start: int, end: int) -> tuple[list[Element], bool]:
        """Return the rows between two split points, and whether the table ends there.

        The first fragment also includes the rows in the file's prefix.
        """
        if start > end:
            raise ValueError("the cuts cross")
        if start == end:
            return [], False
        closing_tags = self._closing if end < self._size else b""
        rows, ends_table = self._parse(
            self._opening + read_bytes(self._stream, start, end) + closing_tags
        )
        return rows if start == self._first_cut else rows[len(self.head) :], ends_table


def _summarize_chunk(
    dialect: Dialect, reader: _FragmentReader, start: int, end: int
) -> dict:
    rows, ends_table = reader.rows_between(start, end)
    # Parse every cell now, so that an invalid one is detected before any row of the file is emitted.
    deque(dialect.read_rows(reader.head, enumerate(rows, start=2)), maxlen=0)
    n_leading = next(
        (i for i, row in enumerate(rows) if dialect.stated_position(row)), len(rows)
    )
    positions = [
        position
        for position, _ in index_elements(rows[n_leading:], dialect.stated_position)
    ]
    if any(previous > current for previous, current in pairwise(positions)):
        raise ValueError("the rows are out of order")
    summary = {
        "span": {"start": start, "end": end},
        "n_rows": len(rows),
        "ends_table": ends_table,
    }
    return summary | (
        {"latest_start": positions[0] - n_leading, "last_position": positions[-1]}
        if positions
        else {}
    )


def survey(
    dialect: Dialect, stream: BinaryIO, start: int, end: int, size: int
) -> Iterator[dict]:
    """Yield ``span``, ``n_rows`` and ``ends_table`` for a byte range's fragment, or an empty dict if it is invalid.

    If any row has an explicit index, the summary also includes ``last_position`` and ``latest_start``: the
    highest position the first row can have while keeping all rows in order.
    """
    try:
        reader = _FragmentReader(dialect, stream, size)
        summary = _summarize_chunk(
            dialect, reader, reader.cut_after(start), reader.cut_after(end)
        )
    except (ValueError, ParseError, expat.ExpatError):
        summary = {}
    yield summary


def read_piece(
    dialect: Dialect, stream: BinaryIO, span: dict, size: int, position_before: int
) -> Iterator[dict]:
    """Yield each row of a fragment found by ``survey`` as an ``item``, given the position of the preceding row."""
    reader = _FragmentReader(dialect, stream, size)
    rows, _ = reader.rows_between(**span)
    for row in dialect.read_rows(
        reader.head, index_elements(rows, dialect.stated_position, position_before)
    ):
        yield {"item": row}
