"""Readers and writers: landed snapshots, saved API replies and the warehouse tables."""
