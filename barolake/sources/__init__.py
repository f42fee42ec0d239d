"""Data sources and sinks: topics, tables, exported snapshots and shared scratch storage."""
