"""Batch jobs that combine sources, operators and models to publish tables."""
