"""Tokenize batches of texts into dictionary-encoded arrays, so expensive operations run once per distinct word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.tasks import objects

# Spark regex patterns for a token delimited by ASCII whitespace, and for the whitespace itself.
WORD_PATTERN = r"[^\x20\x09-\x0D]++"
SPACE_PATTERN = r"[\x20\x09-\x0D]*+"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``vocabulary`` in text order; ``counts`` is each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each text in ``codes``, followed by the end offset of the last text."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def spelled(self, vocabulary: pa.Array) -> Words:
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        counts = np.diff(np.searchsorted(np.flatnonzero(is_non_empty), self.bounds))
        return Words(vocabulary, self.codes[is_non_empty], counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the zero-copy inverse of :func:`utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_on_whitespace(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().to_numpy(),
    )


def _split(texts: pa.Array, separators: str = "") -> Words:
    data, offsets = utf8_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    return _split_on_whitespace(
        strings_from_utf8(data.tobytes().translate(translation_table), offsets)
    )


def exact_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace without normalizing the words."""
    words = _split_on_whitespace(texts)
    return words.spelled(words.vocabulary)


def extract_excerpts(
    texts: pa.Array, rows: np.ndarray, first_words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """For each text in ``rows``, return the bytes spanning ``counts`` :func:`exact_words` from index ``first_words``."""
    data, offsets = utf8_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    before = np.append(False, in_word)
    after = np.append(in_word, False)
    starts = np.flatnonzero(after & (is_boundary | ~before))
    ends = np.flatnonzero(before & (is_boundary | ~after))
    first_words = np.searchsorted(starts, offsets)[rows] + first_words
    content = data.tobytes()
    spans = map(
        slice, starts[first_words].tolist(), ends[first_words + counts - 1].tolist()
    )
    return np.fromiter((content[span] for span in spans), object, len(rows))


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and lowercase ASCII letters."""
    words = _split(texts)
    return words.spelled(words.vocabulary)


def split_letter_runs(texts: pa.Array) -> Words:
    """Split into runs of ASCII letters and non-ASCII characters, lowercasing the ASCII letters."""
    words = _split(
        texts,
        "".join(
            character for character in map(chr, range(128)) if not character.isalpha()
        ),
    )
    return words.spelled(words.vocabulary)


def split_normalized_words(texts: pa.Array, digits: bool = True) -> Words:
    """Split on ASCII whitespace and punctuation into lowercase words of only letters, combining marks and digits.

    If ``digits`` is false, digits and adjacent ASCII letters are removed too, since codes and keys are not words.
    """
    words = _split(texts, string.punctuation)
    strip_pattern = (
        r"[^\pL\pM\pN]+" if digits else r"[a-z]*[0-9][a-z0-9]*|[^\pL\pM0-9]+"
    )
    return words.spelled(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), strip_pattern, "")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = objects(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + num_windows]
        hashes *= _WINDOW_BASE
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for ``query_keys`` and return their values, or ``default`` where missing."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
