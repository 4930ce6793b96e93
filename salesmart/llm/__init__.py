"""Operators for preparing large text corpora: filters, deduplication, scans and packing."""
