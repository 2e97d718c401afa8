"""Per-instrument data cleaning and profiling."""
