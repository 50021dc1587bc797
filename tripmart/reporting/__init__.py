"""Datasets for documentation and dashboards: the column catalog, chart feeds and auto-generated charts."""
