"""Scoring models that help teams prioritise loans and applications."""
