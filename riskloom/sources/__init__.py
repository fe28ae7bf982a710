"""Data sources and sinks: CSV exports, stored tables and the shared workspace."""
