"""Job that publishes a warehouse's column catalog and a dashboard for each model."""

from __future__ import annotations

from tripmart.models.views import ENRICHED_TABLE, SUMMARY_TABLE
from tripmart.reporting.auto_dashboard import build_dashboards
from tripmart.reporting.catalog import CATALOG_TABLE, column_catalog
from tripmart.storage.warehouse import Warehouse

DASHBOARDS_TABLE = "reports.dashboards"

_DOCUMENTED_LAYERS = ("raw.", "staging.", "intermediate.", "marts.")


def publish_reports(warehouse: Warehouse) -> list[str]:
    """Rebuild the catalog and dashboards from the published tables and return the names of the tables written."""
    tables = {
        name: warehouse.read(name)
        for name in warehouse.tables()
        if name.startswith(_DOCUMENTED_LAYERS)
    }
    models = {
        name: table
        for name, table in tables.items()
        if name in (ENRICHED_TABLE, SUMMARY_TABLE)
    }
    drafts = []
    if tables:
        drafts.append(warehouse.draft(CATALOG_TABLE, column_catalog(tables)))
    if models:
        drafts.append(warehouse.draft(DASHBOARDS_TABLE, build_dashboards(models)))
    warehouse.publish(*drafts)
    return [draft.name for draft in drafts]
