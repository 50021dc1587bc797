"""Assignment of rows to buckets in a bucketed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.functions.quoting import identifier
from tripmart.operators.skew import HotKeys

BUCKET_COLUMN = "bucket_no"

# Target rows per bucket; a bucket may grow to twice this. A single task sorts it uncompressed, once to join and again
# to write. This many raw bookings take about 150 MB in that task, although the file is a tenth of that size.
BUCKET_ROWS = 250_000
MIN_BUCKETS = 8
# The largest power of two that Spark allows by default. Beyond this limit, the bucket size grows instead.
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class BucketLayout:
    """Hash bucketing by ``key`` into ``count`` buckets, matching Spark's native bucket assignment.

    Null keys and the hot keys in ``hot_hashes`` would cause skew, so they go to ``count`` additional *overflow*
    buckets, salted by ``spread_by``. There, rows with the same key and ``spread_by`` value are co-located.
    """

    key: str
    spread_by: str
    count: int
    hot_hashes: list[int]

    @classmethod
    def plan(
        cls, rows: DataFrame, key: str, spread_by: str, ratio: int = 1
    ) -> BucketLayout:
        """Plan a layout sized for ``ratio`` times the row count of ``rows``. Only the key column is read."""
        required_buckets = -(-ratio * rows.count() // BUCKET_ROWS)
        num_buckets = min(
            1 << (max(required_buckets, MIN_BUCKETS) - 1).bit_length(), MAX_BUCKETS
        )
        return cls(
            key,
            spread_by,
            num_buckets,
            list(HotKeys.find(rows, key, slices=num_buckets).hashes),
        )

    def is_outgrown_by(self, rows: int) -> bool:
        return self.count < MAX_BUCKETS and rows > 2 * self.count * BUCKET_ROWS

    @property
    def overflow(self) -> range:
        return range(self.count, 2 * self.count)

    @property
    def is_hot(self) -> str:
        """A null-safe SQL predicate that matches the rows in overflow buckets."""
        return f"({identifier(self.key)} IS NULL OR {HotKeys(tuple(self.hot_hashes)).test(self.key)})"

    @property
    def bucket_of_row(self) -> str:
        """A SQL expression for a row's bucket number."""
        salted = f"{self.count} + pmod(hash({identifier(self.key)}, {identifier(self.spread_by)}), {self.count})"
        return f"if({self.is_hot}, {salted}, {self._home})"

    @property
    def buckets_of_key(self) -> str:
        """A SQL expression for the array of all buckets that may contain a row's key."""
        return f"if({self.is_hot}, sequence({self.overflow[0]}, {self.overflow[-1]}), array({self._home}))"

    @property
    def _home(self) -> str:
        return f"pmod(hash({identifier(self.key)}), {self.count})"
