"""Incremental versions of the sales aggregates, kept current as sale rows arrive."""
