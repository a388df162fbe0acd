"""Byte-level byte-pair encoding (BPE) and decoding that matches the output of tiktoken.

Words are encoded in batches. Each task collects the distinct words from thousands of documents at a
time and applies the vocabulary's merges to those not cached from earlier batches. No text is shuffled,
and task memory scales with the batch size rather than the corpus size.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.tasks import merge_replay
from shelfwatch.llm.tasks.merge_replay import CharacterClasses, Vocabulary

BATCH_BYTES = 10 << 20

_SURROGATES = range(0xD800, 0xE000)


@cache
def _character_classes() -> CharacterClasses:
    """Return the character ranges that tiktoken treats as letters, numbers and whitespace.

    Unicode versions differ between libraries, so the ranges must come from tiktoken itself. Given a character
    class as its pattern and no merges, it keeps the characters of that class and drops all others.
    """
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def get_char_ranges(pattern: str) -> str:
        encoding = tiktoken.Encoding(
            pattern,
            pat_str=pattern,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        code_points = np.frombuffer(
            bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
            "<u4",
        )
        return "".join(
            f"{chr(run[0])}-{chr(run[-1])}"
            for run in np.split(
                code_points, np.flatnonzero(np.diff(code_points) > 1) + 1
            )
        )

    return CharacterClasses(*map(get_char_ranges, (r"\p{L}", r"\p{N}", r"\s")))


def make_vocabulary(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary from a token-to-rank mapping, which must include all 256 single-byte tokens."""
    return Vocabulary(ranks, _character_classes())


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file from a local directory, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    with open(os.path.join(folder, name), "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return make_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, slab_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each ``(doc_id, text)`` row, including duplicates.

    Null or empty text yields no ids. Special tokens are encoded as ordinary text. Invalid UTF-8 bytes
    are read as U+FFFD. Other columns are ignored regardless of name, and empty input yields empty output.
    """
    return docs.select("doc_id", null_to_empty("text").alias("text")).mapInArrow(
        lambda batches: merge_replay.encode_batches(batches, vocabulary, slab_bytes),
        _schema_with_doc_id(docs, "ids array<int>"),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, ids`` and the ``decoded`` bytes for each ``(doc_id, ids)`` row.

    ``decoded`` is null if ``ids`` is null or contains a null or unknown id. Empty input yields empty output.
    """
    return encoded.select("doc_id", encoded["ids"].cast("array<int>")).mapInArrow(
        lambda batches: merge_replay.decode_batches(batches, vocabulary),
        _schema_with_doc_id(encoded, "ids array<int>, decoded binary"),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, slab_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_replay.decode_batches(
            merge_replay.encode_batches(batches, vocabulary, slab_bytes), vocabulary
        )

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        round_trip, _schema_with_doc_id(docs, "ids array<int>, decoded binary")
    )
