"""Readers and writers: raw tables, delimited extracts, table sets, snapshots."""
