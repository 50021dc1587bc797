"""Data quality: declared key checks, and audits of data that the models silently drop, blank out or miscount."""
