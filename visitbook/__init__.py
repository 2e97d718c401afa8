"""Curation of longitudinal, multi-site study data on Apache Spark.

``functions`` contains column expressions, ``operators`` contains study-agnostic DataFrame transformations,
``sources`` reads and writes files, and ``plans`` and ``streaming`` contain the jobs.
"""

__version__ = "0.2.0"
