"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length training sequences.

The first pass tokenizes each partition, records each document's offset within it, and writes the token ids to shared
storage. Prefix sums over the partition totals convert these into offsets in a global token stream. The second pass
splits the stream into windows and emits one record per piece (the part of a document in one sequence). Neither pass
shuffles tokens, and only the final sequence can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tripmart.llm.tasks import (
    Columns,
    list_array,
    map_batches,
    map_partitions,
    objects,
    slice_batches,
    sanitize_text,
)
from tripmart.llm.tokenizing import chunk_encoder, broadcast_tokenizer
from tripmart.llm.words import strings_from_utf8
from tripmart.session import materialize

SEQUENCE_LENGTH = 2048

# Token ids compress poorly, and dictionary encoding does not help because whole documents do not repeat.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def piece_ids(ids: bytes, length: int) -> np.ndarray:
    """Decode a piece's bytes into an array of ``length`` token ids."""
    return np.frombuffer(ids, f"<u{len(ids) // length}")


def _tokenize_documents(
    docs: DataFrame, end_id: int, tokenizer_file: str | None
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in slice_batches(batches):
            ids, doc_offsets = chunk_encoder(tokenizer_broadcast.value).encode(
                batch["text"]
            )
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            yield {
                "doc_id": batch["doc_id"],
                "partition": np.full(len(batch), partition_id),
                "before": batch_offset + doc_offsets[:-1],
                "doc_tokens": np.diff(doc_offsets),
                "ids": strings_from_utf8(ids, doc_offsets * ids.itemsize).view(
                    pa.large_binary()
                ),
            }
            batch_offset += len(ids)

    text_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, partition int, before long, doc_tokens long, ids binary"
    return materialize(
        map_partitions(text_df, tokenize_partition, schema),
        "tokens",
        options=_UNCOMPRESSED_PARQUET_OPTIONS,
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens, appending ``end_id`` to each document.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids``. Token ids are encoded as little-endian uint16, or as
    uint32 if the vocabulary requires it; :func:`piece_ids` decodes both.

    Documents are packed in input partition order; shuffle them first for a different order. A null or empty text
    produces only ``end_id``. Every row is packed, including rows with null or duplicate ids and documents of any
    length. Extra columns are ignored regardless of name, and empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    tokenized_df = _tokenize_documents(docs, end_id, tokenizer_file)
    partition_totals = dict(
        sorted(tokenized_df.groupBy("partition").agg(F.sum("doc_tokens")).collect())
    )
    base_offsets = {
        "partition": list(partition_totals),
        "base": list(accumulate(partition_totals.values(), initial=0))[:-1],
    }
    base_offsets = docs.sparkSession.createDataFrame(
        pa.table(base_offsets, pa.schema(dict.fromkeys(base_offsets, pa.int64())))
    )
    docs_with_offsets = tokenized_df.join(
        broadcast(base_offsets), "partition"
    ).selectExpr("*", "base + before AS first")

    start_expr = f"greatest(window * {length} - first, 0)"
    length_expr = f"least((window + 1) * {length} - first, doc_tokens) - {start_expr}"
    bytes_per_token = "(length(own) div doc_tokens)"
    piece_expr = f"""struct(
        {start_expr} AS start, {length_expr} AS length, window AS sequence_id, (first + {start_expr}) % {length} AS offset,
        substring(own, {start_expr} * {bytes_per_token} + 1, ({length_expr}) * {bytes_per_token}) AS ids
    )"""
    windows_expr = (
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})"
    )
    # Bind the ids to a lambda variable so they are fetched once per document rather than once per piece.
    explode_expr = f"inline(transform(array(ids), own -> transform({windows_expr}, window -> {piece_expr}))[0])"
    pieces_df = docs_with_offsets.selectExpr("doc_id", "doc_tokens", explode_expr)
    return pieces_df.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``pieces`` with ``ids_crc32``, the CRC-32 of the token ids encoded as 32-bit integers."""
    output_columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )

    def compute_checksums(batch: pa.RecordBatch) -> Columns:
        id_arrays = map(piece_ids, objects(batch["ids"]), batch["length"].to_pylist())
        checksums = [zlib.crc32(ids.astype("<u4")) for ids in id_arrays]
        return {
            name: checksums if name == "ids_crc32" else batch[name]
            for name in output_columns
        }

    return map_batches(
        pieces, compute_checksums, ", ".join(f"{name} long" for name in output_columns)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble one training row per sequence: ``sequence_id``, ``input_ids``, ``doc_ids`` and ``boundaries``.

    ``boundaries`` holds the start offset of each piece, followed by the end offset of the last. A short sequence is
    padded to ``length`` unless its own length is a power of two.
    """
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, length, doc_id, ids))) AS pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    sequences = sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "array_prepend(transform(pieces, piece -> piece.offset + piece.length), 0L) AS boundaries",
        "pieces.ids AS ids",
    )

    def pad_sequences(batch: pa.RecordBatch) -> Columns:
        padded = []
        for piece_bytes, (*_, num_tokens) in zip(
            objects(batch["ids"]), objects(batch["boundaries"])
        ):
            pad_length = length - num_tokens if num_tokens & (num_tokens - 1) else 0
            ids = piece_ids(b"".join(piece_bytes), num_tokens).astype(np.int32)
            padded.append(np.pad(ids, (0, pad_length), constant_values=pad_id))
        return {
            "sequence_id": batch["sequence_id"],
            "input_ids": list_array(np.concatenate(padded), list(map(len, padded))),
            "doc_ids": batch["doc_ids"],
            "boundaries": batch["boundaries"],
        }

    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, boundaries array<long>"
    return map_batches(sequences, pad_sequences, schema)
