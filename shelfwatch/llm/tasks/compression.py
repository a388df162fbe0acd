"""Identify languages by compressing texts with per-language dictionaries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
import zstandard

UNDETERMINED = "und"

COMPRESSION_LEVEL = 6
# Compress in chunks of this size, since a long text would otherwise act as its own dictionary.
CHUNK_BYTES = 2048
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def normalise(text: str) -> bytes:
    """Return lowercase words separated by single spaces. Case, digits and layout carry little language signal."""
    return b" ".join(text.lower().encode().translate(_ASCII_NON_ALPHA_TO_SPACE).split())


def _compute_compressed_sizes(
    dict_content: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return the compressed size of each text, using ``dict_content`` as the dictionary."""
    # Zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        dict_content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    ).compress

    def get_compressed_size(data: bytes) -> int:
        return sum(
            len(compress(data[start : start + CHUNK_BYTES]))
            for start in range(0, len(data), CHUNK_BYTES)
        )

    return np.fromiter(map(get_compressed_size, texts), float, len(texts))


def _predict_languages(
    texts: Sequence[bytes], dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.Array:
    """Predict each text's language. Languages are scored sequentially, so a task holds one compressor at a time."""
    langs, (best, second_best) = np.full(len(texts), UNDETERMINED, object), np.full(
        (2, len(texts)), np.inf
    )
    for lang, dict_content in sorted(dictionaries.items()):
        sizes = _compute_compressed_sizes(dict_content, texts)
        langs[(sizes > 0) & (sizes < best)] = lang
        best, second_best = np.minimum(best, sizes), np.minimum(
            second_best, np.maximum(best, sizes)
        )
    if len(dictionaries) < 2:
        # With a single language, the baseline is compression without a dictionary.
        second_best = _compute_compressed_sizes(b"", texts)
    margins = np.maximum(second_best - best, 0) / np.maximum(second_best, 1)
    rejected = (margins < min_margin) | (best == 0) | np.isinf(best)
    columns = [pa.array(langs, pa.string()), margins, rejected]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def judge(
    batches: Iterator[pa.Array], dictionaries: Mapping[str, bytes], min_margin: float
) -> Iterator[pa.Array]:
    """Yield each text's predicted language, its margin over the runner-up, and whether that margin is too small."""
    letter_regex = regex.compile(r"\p{L}")
    for batch in batches:
        texts = (
            (text.as_py() or b"").decode(errors="replace")
            for text in batch.cast(pa.large_binary())
        )
        yield _predict_languages(
            [normalise(text) if letter_regex.search(text) else b"" for text in texts],
            dictionaries,
            min_margin,
        )
