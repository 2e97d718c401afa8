"""Database version migration: diff the old and new versions, and merge the new export."""
