"""Declared schemas, table and topic readers, and file and topic sinks."""

from pulsebay.sources.tables import read_table, scan_table, table_path
from pulsebay.sources.topics import read_feed, stream_feed, stream_kafka

__all__ = ["read_feed", "read_table", "scan_table", "stream_feed", "stream_kafka", "table_path"]
