"""Lending analytics on Spark: loan observations, application tables, call lists and retention."""

__version__ = "0.1.0"
