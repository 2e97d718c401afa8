"""Extracts and small models for analysts."""
