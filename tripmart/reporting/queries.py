"""Entry points that build the column catalog and dashboards from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import views
from tripmart.models.enriched import enrich
from tripmart.reporting import auto_dashboard as dashboards
from tripmart.reporting import catalog, feeds
from tripmart.sources.tables import read_raw_tables
from tripmart.storage.warehouse import Warehouse


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the column catalog for the two raw tables and four models, and return it without descriptions."""
    bookings, airports = read_raw_tables(spark, data_dir)
    relations = {
        "bookings": bookings,
        "airports": airports,
        **views.materialize_models(bookings, airports),
    }
    catalog_df = Warehouse.scratch(spark, "catalog").replace(
        catalog.CATALOG_TABLE, catalog.column_catalog(relations)
    )
    return catalog_df.drop("description")


def dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart-ready counts (top values, months or bins) for each column of the enriched model except the ID."""
    return feeds.build_dashboard_feeds(
        enrich(*read_raw_tables(spark, data_dir)).drop("UniqueId")
    )


def auto_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the four models, select its charts and compute their data points."""
    return dashboards.build_dashboards(
        views.materialize_models(*read_raw_tables(spark, data_dir))
    )
