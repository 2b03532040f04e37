"""Readers and writers: landed tables, page files, API responses, snapshots."""
