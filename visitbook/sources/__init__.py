"""Readers for study tables and landed files, and writers for snapshots and persisted tables."""
