"""Write token ids as binary shards, pre-shuffled into training order.

The documents' tokens are concatenated into one stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each shard stores one range of slots at a fixed stride. A trainer
reads the files sequentially and can resume at any slot with a single seek.

Texts are tokenized in their input partitions and staged. Each document segment's destination is computed from
token counts alone and grouped by staged file, so tokens are shuffled only once: from staging to their shard.

The output directory contains ``shard-<n>.bin`` (raw little-endian unsigned ids), a Parquet ``index``, and
``manifest.json``, which is written last. The output depends only on the rows and the layout, not on input
order or partitioning.
"""

from __future__ import annotations

import math
from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import fingerprint, null_to_empty
from shelfwatch.llm.byte_bpe import BATCH_BYTES, Vocabulary, encode
from shelfwatch.llm.expressions import int_div
from shelfwatch.llm.permutation import permute
from shelfwatch.llm.tables import bounded_sample
from shelfwatch.llm.tasks import shard_files
from shelfwatch.llm.tasks.shard_files import MANIFEST_FILENAME, Manifest, TokenCodec
from shelfwatch.operators.skew import SUM, compute_running_totals
from shelfwatch.sources.folders import HadoopFolder, publish_table

INDEX_SCHEMA = (
    "slot bigint, sequence_no bigint, shard string, byte_offset bigint, n_tokens int, "
    "doc_ids array<bigint>, sha256 string"
)

_PACK_SCHEMA = (
    "documents array<struct<doc_id: bigint, ticket: struct<hash1: bigint, hash2: bigint>, first: int, n_tokens: int>>, "
    "tokens binary"
)
_PARCEL_SCHEMA = "shard int, pieces array<struct<doc_id: bigint, start: bigint, slot: bigint, size: int>>, tokens binary"
# Rows with the same fingerprint (``ticket``) are duplicates. The location columns only spread them across tasks.
_STREAM_ORDER = ["ticket", "file", "pack", "first"]
# A pack holds the tokens of about 1 MB of text, and a task loads one file of packs at a time.
_PACKS_PER_FILE = 32
# The sample only tunes token compression between tasks. It does not affect the output.
_CODEC_SAMPLE_DOCS = 500


def _claim_output_dir(folder: HadoopFolder, manifest: Manifest) -> None:
    """Create the layout marker file. Raise if the folder contains a completed run or unrelated files."""
    marker = "-".join(map(str, ("_layout", *astuple(manifest))))
    if folder.exists(MANIFEST_FILENAME):
        raise FileExistsError(f"{folder.path} holds finished shards.")
    if not folder.exists(marker):
        if folder.names():
            raise FileExistsError(
                f"{folder.path} holds something other than a stopped run with this layout."
            )
        folder.touch(marker)


def _fit_codec(
    docs: DataFrame, vocabulary: Vocabulary, manifest: Manifest
) -> TokenCodec:
    ids = encode(bounded_sample(docs, "doc_id", _CODEC_SAMPLE_DOCS), vocabulary).select(
        F.explode("ids").alias("id")
    )
    return TokenCodec(dict(ids.groupBy("id").count().collect()), manifest)


def _split_into_segments(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents at sequence boundaries, returning one row per segment.

    A segment has ``size`` tokens, at offset ``first`` in its pack and offset ``start`` in the token stream.
    """
    with_offsets = compute_running_totals(
        documents.withColumn("end", F.col("n_tokens")), [], _STREAM_ORDER, {"end": SUM}
    )
    length = manifest.sequence_length
    offset = F.col("end") - F.col("n_tokens")
    end = F.col("end")
    start = F.greatest(offset, F.col("sequence_no") * length)
    return with_offsets.withColumn(
        "sequence_no",
        F.explode(F.sequence(int_div(offset, length), int_div(end - 1, length))),
    ).select(
        *("file", "pack", "doc_id"),
        (F.col("first") + start - offset).alias("first"),
        start.alias("start"),
        permute(
            F.col("sequence_no"), F.lit(manifest.n_sequences), F.lit(manifest.key)
        ).alias("slot"),
        (F.least(end, (F.col("sequence_no") + 1) * length) - start)
        .cast("int")
        .alias("size"),
    )


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, write them as shards, and return an index with one row per sequence.

    Every row, including duplicates and rows with a null id, contributes its full text followed by the end-of-text
    id (the first id unused by the vocabulary). A null or empty text contributes only that id. Long texts span as
    many sequences as needed. The stream's last sequence is padded with the same id, and ``n_tokens`` excludes
    the padding. Other columns are ignored regardless of their names. Empty input produces no shards.

    An interrupted run can be retried: the same call writes identical bytes to the same directory. Raises
    ``FileExistsError`` if the directory contains a completed run, or anything other than an interrupted run
    with this layout. Each task holds one shard in memory.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(docs.sparkSession, output_dir)
    manifest = Manifest(
        key, sequence_length, sequences_per_shard, end_of_text=vocabulary.size
    )
    _claim_output_dir(folder, manifest)
    docs = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    codec = _fit_codec(docs, vocabulary, manifest)

    with folder.staging() as staging:
        packs_dir = f"{folder.path}/{staging}/packs"
        hashed_docs = docs.withColumn(
            "ticket", fingerprint(F.lit(key), "doc_id", "text")
        )
        packs = hashed_docs.mapInArrow(
            partial(shard_files.pack_documents, vocabulary, codec, BATCH_BYTES),
            _PACK_SCHEMA,
        )
        packs.write.option("maxRecordsPerFile", _PACKS_PER_FILE).parquet(packs_dir)
        staged = spark.read.schema(_PACK_SCHEMA).parquet(packs_dir)
        documents = staged.selectExpr(
            "_metadata.file_name AS file",
            "_metadata.row_index AS pack",
            "inline(documents)",
        )
        n_files, n_tokens = documents.agg(
            F.count_distinct("file"), F.zeroifnull(F.sum("n_tokens"))
        ).first()

        manifest = replace(manifest, n_tokens=n_tokens)
        by_file = (
            _split_into_segments(documents, manifest)
            .repartition(max(n_files, 1), "file")
            .sortWithinPartitions("file")
        )
        payloads = by_file.mapInArrow(
            partial(shard_files.post_pieces, codec, manifest, packs_dir), _PARCEL_SCHEMA
        )
        by_shard = payloads.repartitionById(
            max(math.ceil(manifest.n_sequences / sequences_per_shard), 1), "shard"
        )
        index = by_shard.mapInArrow(
            partial(shard_files.write_shard, codec, manifest, folder.path), INDEX_SCHEMA
        )
        index = publish_table(index, folder.path, "index")
    manifest.save(folder.path)
    return index
