"""Storage layer: Parquet tables with atomic overwrite, append and merge."""
