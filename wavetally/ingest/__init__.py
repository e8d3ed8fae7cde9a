"""Ingestion of raw records into stored tables: cleaning, loading and merging."""
