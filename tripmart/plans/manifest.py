"""The load manifest: a table of the uploads that a job has processed and their results.

An upload is identified by its path, upload time and size, so an overwritten file counts as a new upload. Pending
uploads are found by anti-joining a bucket listing to the manifest. Only those are fetched to the driver, in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tripmart.storage.warehouse import TableVersion, Warehouse

UPLOADS_PER_BATCH = 2_000
# Each batch adds a folder to the manifest. Above this limit the folders are compacted.
MAX_FOLDERS = 32

_ENTRY_SCHEMA = pa.schema(
    {
        "entry_no": pa.int64(),
        "object_key": pa.string(),
        "table_name": pa.string(),
        "uploaded_at_ms": pa.int64(),
        "size_bytes": pa.int64(),
        "status": pa.string(),
        "reason": pa.string(),
        "row_count": pa.int64(),
        "column_count": pa.int32(),
        "datetime_columns": pa.int32(),
        "plan": pa.string(),
    }
)
_UPLOAD_KEY_COLUMNS = "object_key, uploaded_at_ms, size_bytes"


class Manifest:
    """An append-only log of processed uploads, ordered by ``entry_no``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name

    def entries(self) -> DataFrame:
        empty_df = self._warehouse.spark.createDataFrame(_ENTRY_SCHEMA.empty_table())
        if self._warehouse.current(self._name) is None:
            return empty_df
        return empty_df.unionByName(
            self._warehouse.read(self._name), allowMissingColumns=True
        )

    def latest(self) -> DataFrame:
        """Return the latest entry for each object key."""
        return _get_latest_entries(self.entries(), "object_key")

    def in_tables(self) -> DataFrame:
        """Return the entry of the upload currently loaded in each table."""
        return _get_latest_entries(
            self.entries().filter("status = 'loaded'"), "table_name"
        )

    def pending(self, listing: DataFrame) -> DataFrame:
        """Return the rows of ``listing`` with no up-to-date entry. Its ``collides`` column flags table name collisions.

        An entry becomes stale when the file changes, when a name collision appears or is resolved, or when another
        file has since been loaded into its table. Uploads with status 'error' are always retried.
        """
        if self._warehouse.current(self._name) is None:
            return listing
        loaded_keys = self.in_tables().selectExpr("object_key", "true AS is_held")
        valid_entries = self.latest().join(loaded_keys, "object_key", "left")
        valid_entries = valid_entries.filter(
            "if(status = 'loaded', is_held, status != 'error')"
        )
        processed_keys = valid_entries.selectExpr(
            f"struct({_UPLOAD_KEY_COLUMNS}, status = 'collision' AS collides) AS known"
        )
        return listing.join(
            processed_keys,
            expr(f"struct({_UPLOAD_KEY_COLUMNS}, collides) = known"),
            "left_anti",
        )

    def draft(self, entries: Sequence[Mapping[str, Any]]) -> TableVersion:
        """Draft the manifest with ``entries`` appended, to be published together with the tables they describe."""
        warehouse = self._warehouse
        version = self._warehouse.current(self._name)
        existing_count = (
            0
            if version is None
            else (
                version.statistics.rows
                if version.statistics
                else self.entries().count()
            )
        )
        new_entries = [
            {**entry, "entry_no": entry_no}
            for entry_no, entry in enumerate(entries, start=existing_count + 1)
        ]
        draft = warehouse.added_to_current(
            warehouse.draft_local(
                self._name, pa.Table.from_pylist(new_entries, _ENTRY_SCHEMA)
            )
        )
        if len(draft.folders) > MAX_FOLDERS:
            return warehouse.draft(self._name, warehouse.read(draft).hint("rebalance"))
        return draft


def _get_latest_entries(entries: DataFrame, key: str) -> DataFrame:
    return (
        entries.groupBy(key)
        .agg(expr(f"max(struct({', '.join(_ENTRY_SCHEMA.names)})) AS entry"))
        .select("entry.*")
    )


def iter_batches(uploads: DataFrame) -> Iterator[list[Row]]:
    """Yield the rows of ``uploads`` in ordered batches, fetching one partition at a time."""
    rows = uploads.toLocalIterator()
    while batch := list(islice(rows, UPLOADS_PER_BATCH)):
        yield batch
