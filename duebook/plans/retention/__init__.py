"""Data retention: archive and purge records that are no longer needed in the live tables."""
