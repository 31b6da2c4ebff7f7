"""Lending jobs, with one package per subject area.

In each package, `jobs.py` holds the entry points, which take a SparkSession and directory paths. The
other modules implement the logic as DataFrame transformations, and `sql/` holds the equivalent
reference queries used by the tests.
"""
