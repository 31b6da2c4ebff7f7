"""Readers for source tables and writers for published and intermediate tables."""
