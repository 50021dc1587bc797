"""Store each booking's latest version using merge-on-read, so that upsert cost scales with the batch, not the table.

Rewriting a partition for one updated row makes every batch's cost grow with the history. Instead, a batch only appends
its latest record per id, and readers let these *changes* override the *compacted* rows. Once the changes exceed a fixed
fraction of the table they are compacted in one rewrite, which keeps total rewrite cost proportional to total input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripmart.models.versions import get_latest_by_arrival
from tripmart.operators.skew import LookupTable
from tripmart.storage.warehouse import TableVersion, Warehouse

BOOKING_VERSIONS_TABLE = "raw.booking_versions"
MAX_UNCOMPACTED_RATIO = 0.2

_COMPACTED_COLUMN = "is_settled"


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest row for each id. Compacted rows are shuffled only if their id has a change."""
    compacted_df, changes_df = (
        versions_df.filter(col(_COMPACTED_COLUMN) == flag).drop(_COMPACTED_COLUMN)
        for flag in (True, False)
    )
    changed_ids = LookupTable(changes_df.select("UniqueId"))
    updated_df = get_latest_by_arrival(
        changed_ids.join(compacted_df, "UniqueId", how="left_semi").unionByName(
            changes_df
        )
    )
    return changed_ids.join(compacted_df, "UniqueId", how="left_anti").unionByName(
        updated_df
    )


def latest_bookings(warehouse: Warehouse) -> DataFrame:
    """Return the last record to arrive for each booking id, with its feed position and the id's ``n_records``."""
    return _get_latest_versions(warehouse.read(BOOKING_VERSIONS_TABLE))


def draft_versions(warehouse: Warehouse, records_df: DataFrame) -> TableVersion:
    """Draft the versions table with ``records_df`` upserted by id. Records without an id are ignored."""
    is_initial_load = warehouse.current(BOOKING_VERSIONS_TABLE) is None
    draft = warehouse.draft_append(
        BOOKING_VERSIONS_TABLE,
        get_latest_by_arrival(records_df).withColumn(
            _COMPACTED_COLUMN, lit(is_initial_load)
        ),
    )
    versions_df = warehouse.read(draft)
    row_count = draft.statistics.rows if draft.statistics else versions_df.count()
    # Parquet footer statistics let this count skip all compacted rows.
    if (
        is_initial_load
        or versions_df.filter(col(_COMPACTED_COLUMN) == lit(False)).count()
        <= MAX_UNCOMPACTED_RATIO * row_count
    ):
        return draft
    return warehouse.draft(
        BOOKING_VERSIONS_TABLE,
        _get_latest_versions(versions_df).withColumn(_COMPACTED_COLUMN, lit(True)),
    )
