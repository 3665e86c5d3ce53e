"""Readers and writers for table files, snapshots, raw feeds, databases and JSON exports."""
