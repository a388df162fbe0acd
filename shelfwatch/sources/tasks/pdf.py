"""Extract page text from simple PDFs, for clusters without a PDF library.

Supports the output of basic report generators: uncompressed objects, WinAnsi-encoded fonts, and
lines that share one left margin and use spaces for indentation and word gaps. Other PDFs are
rejected to avoid misreading them; for those, pass a decoder built on a full PDF library.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

_OBJECT = re.compile(
    rb"(?s)(\d+)\s+\d+\s+obj\b(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj"
)
_LINK = re.compile(rb"(\d+)\s+\d+\s+R\b")
_UNSUPPORTED = re.compile(
    rb"/(Encrypt|ObjStm|Type0|Type3|Encoding(?!\s*+/WinAnsiEncoding))\b"
)
_FONT = re.compile(rb"/Type\s*/Font\b")
_TOKEN = re.compile(
    rb"(?s)\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|/?[^\s()<>\[\]/]+"
)
_ESCAPE = re.compile(rb"(?s)\\(?:([0-7]{1,3})|(\r\n|.))")
_ESCAPED = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

# Minimum shift, in thousandths of the font size, that counts as a word gap rather than kerning.
_WORD_GAP = 150
# Sentinel for a word gap or a horizontal move within a line. The encoding does not use this byte.
_SHIFT = b"\x81"

# Maps object number to (dictionary, stream).
PdfObjects = dict[int, tuple[bytes, bytes]]


def _get_object_refs(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers under a key that holds an indirect reference or an array of them."""
    match = re.search(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return [int(number) for number in _LINK.findall(match[1])] if match else []


def _pages(objects: PdfObjects, number: int) -> Iterator[bytes]:
    dictionary = objects[number][0]
    if b"/Kids" not in dictionary:
        yield dictionary
    for child_number in _get_object_refs(dictionary, b"/Kids"):
        yield from _pages(objects, child_number)


def _stream(dictionary: bytes, data: bytes) -> bytes:
    return zlib.decompress(data) if b"/Filter" in dictionary else data


def _unescape(escape: re.Match) -> bytes:
    return (
        bytes([int(escape[1], 8) % 256])
        if escape[1]
        else _ESCAPED.get(escape[2], escape[2])
    )


def _extract_page_text(content_stream: bytes, left_margins: set[tuple]) -> str:
    """Extract a page's text, concatenating strings until an operator starts a new line.

    Each line's starting position is added to ``left_margins``.
    """
    lines = [b""]
    operands = []
    transform_stack = [()]
    x = 0.0
    y = None
    repositioned = False
    for token in _TOKEN.findall(content_stream):
        if not (token[:1].isalpha() or token in (b"'", b'"')):
            operands.append(token)
            continue
        y_changed = False
        match token:
            case b"q":
                transform_stack.append(transform_stack[-1])
            case b"Q":
                transform_stack.pop()
            case b"cm":
                transform_stack[-1] += tuple(operands[:5])
            case b"BT":
                x = 0.0
            case b"Td" | b"TD":
                x = x + float(operands[-2])
                y_changed = float(operands[-1]) != 0
                repositioned = True
            case b"Tm":
                x = float(operands[-2])
                y_changed = float(operands[-1]) != y
                repositioned = True
                y = float(operands[-1])
        if token in (b"T*", b"'", b'"') or (y_changed and lines[-1]):
            lines.append(b"")
        for operand in operands if token in (b"Tj", b"TJ", b"'", b'"') else ():
            if not operand.startswith((b"(", b"<")):
                lines[-1] += _SHIFT * (token == b"TJ" and float(operand) <= -_WORD_GAP)
                continue
            if not lines[-1]:
                left_margins.add((*transform_stack[-1], round(x)))
            elif repositioned:
                lines[-1] += _SHIFT
            is_hex = operand.startswith(b"<")
            repositioned = False
            lines[-1] += (
                bytes.fromhex(operand[1:-1].decode())
                if is_hex
                else _ESCAPE.sub(_unescape, operand[1:-1])
            )
        operands = []
    text = b"\n".join(lines)
    if re.search(rb"(?<! )%s(?! )" % _SHIFT, text):
        raise ValueError("words that are spaced by position need a full PDF library")
    return text.replace(_SHIFT, b"").decode("cp1252", errors="replace")


def plain_pdf_pages(content: bytes) -> list[str]:
    """Return the text of each page, in order. Raises if the file cannot be read in full."""
    if not content.startswith(b"%PDF-") or not content.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF")
    if feature := _UNSUPPORTED.search(content):
        raise ValueError(f"{feature[1].decode()} needs a full PDF library")
    objects = {
        int(number): (dictionary, data)
        for number, dictionary, data in _OBJECT.findall(content)
    }
    catalog = objects[
        _get_object_refs(content[content.rindex(b"/Root") :], b"/Root")[0]
    ][0]
    left_margins = set()
    page_texts = [
        _extract_page_text(
            b"\n".join(
                _stream(*objects[number])
                for number in _get_object_refs(page, b"/Contents")
            ),
            left_margins,
        )
        for page in _pages(objects, _get_object_refs(catalog, b"/Pages")[0])
    ]
    if not any(text.strip() for text in page_texts):
        raise ValueError("no text layer")
    if len(left_margins) > 1:
        raise ValueError("lines that are indented by position need a full PDF library")
    fonts = [
        dictionary for dictionary, _ in objects.values() if _FONT.search(dictionary)
    ]
    if any(b"/WinAnsiEncoding" not in font for font in fonts) and not all(
        map(str.isascii, page_texts)
    ):
        raise ValueError("a font's own encoding needs a full PDF library")
    return page_texts
