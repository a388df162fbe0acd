"""Split token streams into fixed-length sequences, and read and write the shard files that store them."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard

from shelfwatch.llm.tasks import merge_replay
from shelfwatch.sources.tasks import storage

MANIFEST_FILENAME = "manifest.json"

_SEGMENT_COLUMNS = ["doc_id", "start", "slot", "size"]


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata that a reader needs to locate a slot."""

    key: int
    sequence_length: int
    sequences_per_shard: int
    end_of_text: int
    n_tokens: int = 0

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    @property
    def stride(self) -> int:
        return self.sequence_length * self.dtype.itemsize

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    def address(self, slot: int) -> tuple[str, int]:
        """Return the shard filename and byte offset of a slot."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", position * self.stride

    def save(self, folder: str) -> None:
        fs, base_path = storage.resolve_filesystem(folder)
        with storage.new_file(fs, f"{base_path}/{MANIFEST_FILENAME}") as stream:
            stream.write(json.dumps(asdict(self), indent=1).encode())

    @classmethod
    def load(cls, folder: str) -> Manifest:
        fs, base_path = storage.resolve_filesystem(folder)
        with fs.open_input_stream(f"{base_path}/{MANIFEST_FILENAME}") as stream:
            return cls(**json.load(stream))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed run's sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    manifest, slot = Manifest.load(folder), first_slot
    fs, base_path = storage.resolve_filesystem(folder)
    while slot < manifest.n_sequences:
        filename, offset = manifest.address(slot)
        end = min(
            manifest.n_sequences,
            (slot // manifest.sequences_per_shard + 1) * manifest.sequences_per_shard,
        )
        with fs.open_input_file(f"{base_path}/{filename}") as shard:
            shard.seek(offset)
            for _ in range(slot, end):
                yield np.frombuffer(
                    shard.read(manifest.stride),
                    manifest.dtype,
                    manifest.sequence_length,
                )
        slot = end


class TokenCodec:
    """Compresses token ids to about half their size for a shuffle, as Spark's own compression does little for them.

    Ids are remapped to their frequency rank, and each byte plane is entropy-coded separately.
    """

    def __init__(self, counts: Mapping[int, int], manifest: Manifest):
        self.dtype = manifest.dtype
        self.end_of_text = manifest.end_of_text
        frequencies = np.array(
            [counts.get(token, 0) for token in range(manifest.end_of_text + 1)]
        )
        self._ids = np.argsort(-frequencies, kind="stable").astype(self.dtype)
        self._numbers = np.argsort(self._ids).astype(self.dtype)

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=1)

    @cached_property
    def _decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor()

    def pack(self, ids: np.ndarray) -> bytes:
        planes = (
            self._numbers.take(ids)
            .view(np.uint8)
            .reshape(-1, self.dtype.itemsize)
            .T.copy()
        )
        frame = self._compressor.compressobj(size=planes.size)
        blocks = [
            frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join(blocks) + frame.flush()

    def unpack(self, packed: bytes) -> np.ndarray:
        planes = np.frombuffer(self._decompressor.decompress(packed), np.uint8).reshape(
            self.dtype.itemsize, -1
        )
        return self._ids.take(np.stack(planes, axis=1).view(self.dtype).ravel())


def _to_single_list_array(rows: pa.RecordBatch) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())


def pack_documents(
    vocabulary: merge_replay.Vocabulary,
    codec: TokenCodec,
    slab_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into packs of ``documents`` and their concatenated ``tokens``, with end-of-text after each text."""
    for batch in merge_replay.encode_batches(batches, vocabulary, slab_bytes):
        sizes = batch["ids"].value_lengths().to_numpy()
        ids = np.insert(
            batch["ids"].flatten().to_numpy(), sizes.cumsum(), codec.end_of_text
        )
        offsets = np.cumsum(sizes + 1, dtype=np.int32) - sizes - 1
        documents = (
            batch.drop_columns("ids")
            .append_column("first", offsets)
            .append_column("n_tokens", sizes + 1)
        )
        yield pa.record_batch(
            {"documents": _to_single_list_array(documents), "tokens": [codec.pack(ids)]}
        )


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Regroup batches into one batch per file. The input must be sorted by ``file``."""
    file_batches = (
        (filename, batch.filter(pc.equal(batch["file"], filename)))
        for batch in batches
        for filename in batch["file"].unique().to_pylist()
    )
    for filename, group in groupby(file_batches, itemgetter(0)):
        yield filename, pa.concat_batches([file_batch for _, file_batch in group])


def post_pieces(
    codec: TokenCodec,
    manifest: Manifest,
    packs_dir: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each segment's tokens from the staged packs, emitting one row per source file and target ``shard``."""
    fs, base_path = storage.resolve_filesystem(packs_dir)
    for filename, segments in _group_batches_by_file(batches):
        pack_table = pq.ParquetFile(f"{base_path}/{filename}", filesystem=fs).read(
            ["tokens"], use_threads=False
        )
        packs, segments = [
            codec.unpack(pack) for pack in pack_table["tokens"].to_pylist()
        ], segments.sort_by("slot")
        locations = zip(
            *(segments[column].to_pylist() for column in ("pack", "first", "size"))
        )
        segment_tokens = [
            packs[pack][offset : offset + size] for pack, offset, size in locations
        ]
        shards, starts = np.unique(
            segments["slot"].to_numpy() // manifest.sequences_per_shard,
            return_index=True,
        )
        bounds = [*starts.tolist(), len(segments)]
        shard_payloads = {
            "shard": shards.astype(np.int32),
            "pieces": pa.ListArray.from_arrays(
                bounds, segments.select(_SEGMENT_COLUMNS).to_struct_array()
            ),
            "tokens": [
                codec.pack(np.concatenate(segment_tokens[start:end]))
                for start, end in pairwise(bounds)
            ],
        }
        yield pa.record_batch(shard_payloads)


def write_shard(
    codec: TokenCodec,
    manifest: Manifest,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble one shard's sequences from its segments, write the shard file, and yield its index rows."""
    length = manifest.sequence_length
    n_rows = min(manifest.sequences_per_shard, manifest.n_sequences)
    sequences = np.full((n_rows, length), manifest.end_of_text, manifest.dtype)
    segment_batches = []
    for batch in batches:
        segment_batches.append(
            pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        )
        ids = np.concatenate(
            [codec.unpack(payload) for payload in batch["tokens"].to_pylist()]
        )
        starts, slots, sizes = (
            segment_batches[-1][column].to_numpy() for column in _SEGMENT_COLUMNS[1:]
        )
        for row, offset, size, end in zip(
            slots % n_rows, starts % length, sizes, sizes.cumsum()
        ):
            sequences[row, offset : offset + size] = ids[end - size : end]
    if not segment_batches:
        return

    segments = pa.concat_batches(segment_batches).sort_by(
        [("slot", "ascending"), ("start", "ascending")]
    )
    slots, slot_offsets = np.unique(segments["slot"].to_numpy(), return_index=True)
    (fs, base_path), (filename, _) = storage.resolve_filesystem(
        folder
    ), manifest.address(slots[0])
    with storage.new_file(fs, f"{base_path}/{filename}") as shard:
        shard.write(sequences[: len(slots)])
    index = {
        "slot": slots,
        "sequence_no": segments["start"].to_numpy()[slot_offsets] // length,
        "shard": [filename] * len(slots),
        "byte_offset": np.arange(len(slots)) * manifest.stride,
        "n_tokens": np.add.reduceat(
            segments["size"].to_numpy(), slot_offsets, dtype=np.int32
        ),
        "doc_ids": pa.ListArray.from_arrays(
            np.append(slot_offsets, len(segments)), segments["doc_id"]
        ),
        "sha256": [hashlib.sha256(ids).hexdigest() for ids in sequences[: len(slots)]],
    }
    yield pa.record_batch(index)
