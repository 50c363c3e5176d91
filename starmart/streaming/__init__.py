"""Streaming tables over incoming files and trades, with exactly-once processing across restarts."""
