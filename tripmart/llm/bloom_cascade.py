"""Bloom filter cascade: exact set membership over a known universe of keys, using a few bits per member.

Level 0 contains the members. Level 1 contains the non-members that are false positives at level 0, level 2 the
members that are false positives at level 1, and so on until a level has no false positives. A key is a member if
it matches an odd number of levels before its first miss.

See Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers", 2017.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.llm.tasks import Columns, map_batches, objects
from tripmart.session import materialize

# Each level costs a few Spark jobs, so use more bits than is space-optimal to reduce the number of levels.
FALSE_POSITIVE_RATE = 1 / 256


def _bit_positions(
    keys: pa.Array, seed: int, num_hashes: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks of all keys, once per hash function."""
    digests = b"".join(
        xxhash.xxh3_128_digest(key, seed)
        for key in objects(keys.cast(pa.large_binary()))
    )
    state, step = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    for _ in range(num_hashes):
        state = (state ^ state >> 32) * np.uint64(0x9E3779B97F4A7C15) + step
        bit_index = (state >> 16) % bits
        yield bit_index >> 6, 1 << (bit_index & 63)


@dataclass(frozen=True)
class _BloomLevel:
    seed: int
    hashes: int
    words: np.ndarray

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, rate: float, seed: int
    ) -> _BloomLevel:
        """Build the filter on the executors, collecting only the words of its bit array to the driver."""
        num_hashes = math.ceil(-math.log2(rate))
        words = np.zeros(math.ceil(num_keys * num_hashes / math.log(2) / 64), np.uint64)
        bits = 64 * len(words)

        def compute_bit_masks(batch: pa.RecordBatch) -> Columns:
            word_indices, masks = map(
                np.concatenate,
                zip(*_bit_positions(batch["key"], seed, num_hashes, bits)),
            )
            return {"word": word_indices.view(np.int64), "bits": masks.view(np.int64)}

        words_df = (
            map_batches(keys, compute_bit_masks, "word long, bits long")
            .groupBy("word")
            .agg(expr("bit_or(bits) AS bits"))
        )
        table = words_df.toArrow()
        words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        return cls(seed, num_hashes, words)

    def passes(self, keys: pa.Array) -> np.ndarray:
        probes = _bit_positions(keys, self.seed, self.hashes, 64 * len(self.words))
        return np.logical_and.reduce(
            [self.words[word_indices] & masks != 0 for word_indices, masks in probes]
        )

    def passing(self, keys: DataFrame) -> DataFrame:
        broadcast_level = keys.sparkSession.sparkContext.broadcast(self)

        def filter_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "key": batch["key"].filter(broadcast_level.value.passes(batch["key"]))
            }

        return map_batches(keys, filter_batch, "key string")


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[_BloomLevel, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, rate: float = FALSE_POSITIVE_RATE
    ) -> BloomCascade:
        """Build a cascade from two DataFrames with a string column ``key``, ignoring nulls and duplicates.

        Level 0 is sized to produce about as many false positives in the universe as there are members. The whole
        cascade then takes about ``1.44 * log2(universe / members) + 12`` bits per member.
        """
        members, universe = (
            keys.select("key").dropna() for keys in (members, universe)
        )
        members = materialize(members.distinct(), "listed-keys")
        if not (num_keys := members.count()):
            return cls(())
        levels = [
            _BloomLevel.build(
                members,
                num_keys,
                min(rate, num_keys / max(universe.count(), 1)),
                seed=0,
            )
        ]
        false_positives = materialize(
            levels[0].passing(universe).distinct().join(members, "key", "left_anti"),
            "cascade",
        )
        previous_keys = members
        while num_keys := false_positives.count():
            levels.append(
                _BloomLevel.build(false_positives, num_keys, rate, seed=len(levels))
            )
            false_positives, previous_keys = (
                materialize(levels[-1].passing(previous_keys), "cascade"),
                false_positives,
            )
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership. Exact for members and keys in the universe; any other key may be a false positive."""
        match_counts = np.zeros(len(keys), int)
        active_indices = np.arange(len(keys))
        for level in self.levels:
            active_indices = active_indices[level.passes(keys.take(active_indices))]
            match_counts[active_indices] += 1
        return match_counts % 2 == 1
