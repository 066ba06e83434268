"""Reusable DataFrame operators: typing and deduplication of landed rows, keys,
insert-if-absent deltas, latest rows, rankings and integrity checks."""
