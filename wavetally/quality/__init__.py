"""Catalog data quality: audits, deduplication and near-duplicate detection."""
