"""Readers for the booking tables and request feeds."""

from slotwise.sources.tables import Tables, load_tables, read_feed

__all__ = ["Tables", "load_tables", "read_feed"]
