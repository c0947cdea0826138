"""Corpus preparation on Spark: filtering, deduplication, mixing, packing and search."""
