"""Readers and writers: CSV exports, GeoJSON, topics, tables and report sinks."""
