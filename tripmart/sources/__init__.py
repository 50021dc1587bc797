"""Readers for buckets of JSON files, JSON Lines, whole JSON documents and directories of Parquet tables."""
