"""Test sequence packing against the reference tokenizer's output."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import documents, sort_rows, random_text
from tripmart.llm.packing import (
    assemble_sequences,
    pack_documents,
    piece_ids,
    with_checksums,
)
from tripmart.llm.tokenizing import DEFAULT_TOKENIZER, ChunkEncoder

WHITESPACE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u1680",
]
WHITESPACE_FRAGMENTS += [
    "a",
    "the",
    "É",
    "日本",
    "🙂",
    "7",
    "'",
    "'s",
    "'ll",
    ".",
    "!?",
    "_",
    "€",
    "<|endoftext|>",
    "<|end",
]
TEXT = st.lists(
    st.sampled_from(WHITESPACE_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


def read_tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_encoder_matches_reference_tokenizer(name):
    encoder = ChunkEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(max_examples=600, deadline=None, database=None)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected

    assert_token_ids_match()


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rows = [(doc_id, random_text(doc_id, doc_id * 7)) for doc_id in range(30)]
    rows += [
        (30, None),
        (None, "x"),
        (31, random_text(0, 40_000)),
        (32, "twice"),
        (32, "twice"),
    ]
    pieces_df = pack_documents(documents(spark, rows), end_id=1, length=100)
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    restored_docs = []
    position = 0
    for piece in sorted_pieces:
        assert (
            divmod(position, 100) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 100
        )
        if piece.start == 0:
            restored_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(restored_docs[-1][2])
        restored_docs[-1][2].extend(piece_ids(piece.ids, piece.length).tolist())
        position += piece.length
    checksums = [
        zlib.crc32(piece_ids(piece.ids, piece.length).astype("<u4"))
        for piece in sorted_pieces
    ]
    assert [
        row.ids_crc32
        for row in with_checksums(pieces_df).orderBy("sequence_id", "offset").collect()
    ] == checksums
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert sort_rows(restored_docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=0, length=100)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [
        token for row in sequences for token in row.input_ids[: row.boundaries[-1]]
    ]
    assert token_stream == [token for *_, ids in restored_docs for token in ids]


@pytest.mark.parametrize(
    "words, expected", [(2, [64, 257, 1, 9, 9, 9, 9, 9]), (3, [64, 257, 257, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, words, expected):
    pieces_df = pack_documents(
        documents(spark, [(5, " ".join("a" * words))]), end_id=1, length=8
    )
    assert tuple(assemble_sequences(pieces_df, pad_id=9, length=8).first()) == (
        0,
        expected,
        [5],
        [0, words + 1],
    )


def test_pieces_do_not_overlap_for_in_memory_table(spark):
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(8), "text": ["a a a"] * 8})
    )
    assert sorted(
        row.offset for row in pack_documents(docs_df, end_id=1).collect()
    ) == list(range(0, 32, 4))


def test_empty_table(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), end_id=1), pad_id=0
    ).isEmpty()
