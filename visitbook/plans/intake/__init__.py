"""Ingestion of landed files into tables."""
