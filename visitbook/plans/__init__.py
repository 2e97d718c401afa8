"""Batch jobs, grouped by purpose.

Each job takes a Spark session and the directory containing the study's tables, and returns a DataFrame. Jobs that
write files also take ``output_dir``; if it is omitted, they do a dry run that writes to a scratch directory.
"""
