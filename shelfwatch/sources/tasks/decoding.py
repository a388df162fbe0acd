"""Decode an open file with error handling, so that one corrupt file cannot fail the job."""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import BinaryIO

BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"

# Reads the file from the beginning on every call, and raises if the file cannot be decoded.
Decoder = Callable[[BinaryIO], Iterable]

_CHUNK_BYTES = 16 << 10
# Files with more items than this are decoded a second time instead of being buffered in memory.
_REMEMBERED_ITEMS = 2000


def iter_text_chunks(stream: BinaryIO, encoding: str = "utf-8-sig") -> Iterator[str]:
    """Rewind the stream and iterate over its decoded text in chunks."""
    stream.seek(0)
    return codecs.iterdecode(iter(lambda: stream.read(_CHUNK_BYTES), b""), encoding)


def from_bytes(decode: Callable[[bytes], Iterable], stream: BinaryIO) -> Iterable:
    """Run a decoder that needs the whole file in memory."""
    stream.seek(0)
    return decode(stream.read())


def _is_utf8(stream: BinaryIO) -> bool:
    try:
        return all(iter_text_chunks(stream, "utf-8"))
    except UnicodeDecodeError:
        return False


def outcomes(
    decode: Decoder, is_text: bool, stream: BinaryIO, **_: int
) -> Iterator[dict]:
    """Yield one row per decoded item, or a single row without an item if the file is invalid or has none.

    The whole file is validated before the first row is yielded.
    """
    if is_text and not _is_utf8(stream):
        yield {"fault": BAD_ENCODING}
        return
    try:
        items = iter(decode(stream))
        buffered_items = list(islice(items, _REMEMBERED_ITEMS))
        n_items = len(buffered_items) + sum(1 for _ in items)
    except (MemoryError, ImportError, OSError):
        # These may be environment failures, which must not mark a valid file as malformed.
        raise
    except Exception as error:
        yield {"fault": MALFORMED, "failure": f"{type(error).__name__}: {error}"}
        return
    if not n_items:
        yield {}
    for item_no, item in enumerate(
        buffered_items if n_items == len(buffered_items) else decode(stream), start=1
    ):
        yield {"item_no": item_no, "item": item, "n_items": n_items}
