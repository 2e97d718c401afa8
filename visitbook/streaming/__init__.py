"""Streaming jobs that incrementally ingest the sites' uploads.

Each run processes the files added since the previous run and then exits, so it can be scheduled.
Uploads can arrive months late and must still be counted, so there are no watermarks. Use the RocksDB state store.
"""
