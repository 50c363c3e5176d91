"""Data sources and sinks: raw tables, delivered JSON files, stored tables and scratch space."""
