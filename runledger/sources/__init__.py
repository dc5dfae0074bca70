"""Readers and writers: bus deliveries, run snapshots and the run table."""
