"""Spark jobs for the quarterly accounting filings of Brazilian health insurers.

Transforms take and return DataFrames. Every ``run_*`` function is a complete job that takes
``(spark, data_dir)``, reads its input tables from the data directory and returns the result.
"""

__version__ = "0.1.0"
