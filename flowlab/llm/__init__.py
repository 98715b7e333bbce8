"""Operators for preparing large text corpora: filtering, deduplication, mixing, encoding and search."""
