"""Typed scans of the logs and settings tables, validity rules, sinks and data quality."""

from feedpulse.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
