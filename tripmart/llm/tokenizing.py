"""Helpers for running Hugging Face tokenizers in Spark tasks."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmart.llm.tasks import objects
from tripmart.llm.words import strings_from_utf8, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_CHARS = 64
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 100
_WORD = re.compile(r"[ \n]\w+")

# Byte class flags: a chunk boundary occurs where a low-nibble flag is followed by the matching high-nibble flag.
# In UTF-8, every whitespace character starts with a byte up to 0x20 or with one of four other lead bytes.
_GAP = 1
_ALPHANUMERIC = 2
_SURELY_NO_SPACE = 16
_PUNCTUATION = 32
_BYTE_CLASSES = bytes(
    _GAP * (byte in b" \n")
    + _ALPHANUMERIC * bytes([byte]).isalnum()
    + _SURELY_NO_SPACE * (byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3))
    + _PUNCTUATION * (chr(byte) in string.punctuation)
    for byte in range(256)
)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None
) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_tokenizer(definition: str, special_tokens: tuple[str, ...] = ()) -> Tokenizer:
    """Load a tokenizer with padding, truncation and offset trimming disabled, and add any extra special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(definition) | {"post_processor": None})
    )
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer


class ChunkEncoder:
    """Produce the same token IDs as the tokenizer, many times faster, by encoding each distinct word only once.

    Byte-level BPE never merges across the start of a word or from a word into punctuation, so texts are split at those
    boundaries and each chunk's IDs are cached. Splitting is disabled for other tokenizers and for texts with added tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added = [token["content"] for token in config["added_tokens"]]
        self._cuts = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(re.search(r"[^\w\s]", token) for token in self._added)
        )
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[str, bytes] = {}

    def _chunk_starts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        if self._cuts and len(data):
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            boundary_flags = byte_classes[:-1] & (byte_classes[1:] // 16)
            is_start[:-2] = boundary_flags == _GAP
            is_start[1:-1] |= boundary_flags == _ALPHANUMERIC
            is_start[offsets[offsets > 0] - 1] = False
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_start[offsets[row] : offsets[row + 1]] = False
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, self.id_type).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], False, False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in concatenated batches to reduce per-call overhead. Tokens never merge across chunk boundaries."""
        joined_texts = [
            "".join(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        id_buffer = b"".join(self._encode_apart(joined_texts))
        token_ends = np.cumsum(
            self._token_bytes[np.frombuffer(id_buffer, self.id_type)]
        )
        word_ends = np.cumsum([len(word.encode()) for word in words])
        end_offsets = (
            np.searchsorted(token_ends, word_ends) + 1
        ) * self.id_type.itemsize
        return [
            id_buffer[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _ids_of(self, chunks: np.ndarray) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_CHUNKS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_CHUNKS // 2))
        ids = list(map(self._known.get, chunks))
        uncached_indices = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        uncached_chunks = chunks[uncached_indices].tolist()
        words = [
            chunk for chunk in uncached_chunks if self._cuts and _WORD.fullmatch(chunk)
        ]
        new_entries = dict(zip(words, self._encode_words(words)))
        remaining_chunks = [
            chunk for chunk in uncached_chunks if chunk not in new_entries
        ]
        new_entries.update(zip(remaining_chunks, self._encode_apart(remaining_chunks)))
        self._known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= _MAX_CACHED_CHUNK_CHARS
        )
        for i, chunk in zip(uncached_indices, uncached_chunks):
            ids[i] = new_entries[chunk]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, and the offsets of each text in that array."""
        data, offsets = utf8_bytes(texts)
        chunk_starts = self._chunk_starts(texts, data, offsets)
        chunks = strings_from_utf8(data, chunk_starts).dictionary_encode()
        distinct_chunk_ids = pa.array(
            self._ids_of(objects(chunks.dictionary)), pa.large_binary()
        )
        ids, chunk_offsets = utf8_bytes(distinct_chunk_ids.take(chunks.indices))
        return (
            ids.view(self.id_type),
            chunk_offsets[np.searchsorted(chunk_starts, offsets)]
            // self.id_type.itemsize,
        )


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """Return one shared encoder per Python worker, so that its cache persists across tasks."""
    return ChunkEncoder(definition)
