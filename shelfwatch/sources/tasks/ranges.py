"""Read byte ranges of a file and summarize each one independently of the preceding ranges.

A line belongs entirely to the range it starts in, so multi-byte characters and line endings are never split.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

from shelfwatch.sources.tasks.decoding import BAD_ENCODING

# RFC 4180 with LF or CRLF line endings, in regex syntax valid in both Java and Python. A quote is only special
# at the start of a field, and only if it has a matching closing quote.
_QUOTED = r'(?:[^"]++|"")*+"'
CSV_FIELD = rf'(?:"{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+'
CSV_RECORD = rf"(?=[^\n])(?!\r\n){CSV_FIELD}(?:,{CSV_FIELD})*+"
# Variant for a byte range, where the closing quote may be in a later range.
_OPEN_RECORD = CSV_RECORD.replace(_QUOTED, f"{_QUOTED}?+")

_SEARCH_BYTES = 64 << 10


def read_bytes(stream: BinaryIO, start: int, end: int) -> bytes:
    """Read the bytes in ``[start, end)``, raising ``OSError`` on a short read."""
    stream.seek(start)
    data = stream.read(end - start)
    if len(data) < end - start:
        raise OSError("The file has become shorter since it was listed.")
    return data


def read_spans(stream: BinaryIO, spans: list[dict[str, int]]) -> Iterator[dict]:
    """Read each span from ``start`` to ``end`` and yield the concatenated bytes as ``content``."""
    yield {"content": b"".join(read_bytes(stream, **span) for span in spans)}


def _find_offset_after_separator(
    stream: BinaryIO, separator: bytes, start: int, end: int
) -> int | None:
    for offset in range(start, end, _SEARCH_BYTES):
        if match := re.search(
            separator, read_bytes(stream, offset, min(offset + _SEARCH_BYTES, end))
        ):
            return offset + match.end()
    return None


def _read_range_lines(
    stream: BinaryIO, separator: bytes, start: int, end: int, size: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines that start in the range. The bytes are empty if there are none."""
    data_start = (
        _find_offset_after_separator(stream, separator, start - 1, end - 1)
        if start
        else 0
    )
    if data_start is None:
        return start, b""
    return data_start, read_bytes(
        stream,
        data_start,
        _find_offset_after_separator(stream, separator, end - 1, size) or size,
    )


def _find_encoding_error(data: bytes) -> str | None:
    try:
        data.decode()
    except UnicodeDecodeError:
        return BAD_ENCODING
    return None


def survey_text(
    max_lines: int | None, stream: BinaryIO, start: int, end: int, size: int
) -> Iterator[dict]:
    """Yield the ``span`` of a range's pages (or lines, if ``max_lines`` is set) and the number of chunks in it."""
    data_start, data = _read_range_lines(
        stream, rb"[\n\f]" if max_lines else rb"\f", start, end, size
    )
    if not data:
        return
    # The separator between this range and the next is excluded from both.
    body = data if data_start + len(data) == size else data[:-1]
    yield {
        "fault": _find_encoding_error(data),
        "span": {"start": data_start, "end": data_start + len(body)},
        "n_pieces": sum(
            page.count(b"\n") // max_lines + 1 if max_lines else 1
            for page in body.split(b"\f")
        ),
        "n_form_feeds": data.count(b"\f"),
    }


def survey_csv(stream: BinaryIO, start: int, end: int, size: int) -> Iterator[dict]:
    """Summarize a range's CSV records for both possible initial states: ``outside`` and ``inside`` a quoted field.

    Each summary reports whether a quoted field ``stays_open`` at the end of the range, and describes the records
    for two cases: a later range ``closes`` the field, or none does.
    """
    data_start, data = _read_range_lines(stream, rb"\n", start, end, size)
    if not data:
        return

    def scan_records(prefix: bytes) -> dict:
        def summarize_records(starts: list[int]) -> dict:
            in_range = starts[len(prefix) :]
            return {
                "count": len(in_range),
                "first_starts": [
                    data_start + offset - len(prefix) for offset in in_range[:2]
                ],
            }

        text = prefix + data
        bom_length = len(BOM_UTF8) * (data_start == 0 and data.startswith(BOM_UTF8))
        spans = [
            match.span()
            for match in re.compile(_OPEN_RECORD.encode()).finditer(text, bom_length)
        ]
        stays_open = bool(spans) and spans[-1][1] == len(text)
        starts = unclosed_starts = [offset for offset, _ in spans]
        if stays_open:
            tail_matches = re.compile(CSV_RECORD.encode()).finditer(text, starts[-1])
            unclosed_starts = starts[:-1] + [match.start() for match in tail_matches]
        return {
            "stays_open": stays_open,
            "if_closed": summarize_records(starts),
            "if_unclosed": summarize_records(unclosed_starts),
        }

    closes_quote = re.match(_QUOTED.encode(), data) is not None
    yield {
        "fault": _find_encoding_error(data),
        "closes": closes_quote,
        "outside": scan_records(b""),
        "inside": scan_records(b'"'),
    }
