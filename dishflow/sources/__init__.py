"""Readers for the marketplace's raw sources."""

from dishflow.sources.tables import SourceTables, read_source

__all__ = ["SourceTables", "read_source"]
