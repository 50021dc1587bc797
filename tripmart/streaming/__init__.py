"""Structured Streaming jobs that incrementally update tables as booking files arrive."""
