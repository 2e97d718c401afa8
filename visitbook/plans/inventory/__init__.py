"""Inventory of instrument data availability per subject and event, including the reasons for missing data."""
