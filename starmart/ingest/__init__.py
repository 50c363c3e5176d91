"""Ingestion of delivered JSON files: file scans, delivery validation and the end-to-end ETL run."""
