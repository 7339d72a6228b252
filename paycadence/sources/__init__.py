"""Readers of raw sources and writers of published tables."""

from paycadence.sources.tables import SCHEMAS, MissingSourceError, Sources, read_csv, read_source, read_table

__all__ = ["SCHEMAS", "MissingSourceError", "Sources", "read_csv", "read_source", "read_table"]
