"""Listing, deduplication and selection of a database server's missing-index recommendations."""
