"""Generic DataFrame transformations that are independent of any particular study.

Keys may be heavily skewed, so no operator sends an unbounded group to a single task.
"""
