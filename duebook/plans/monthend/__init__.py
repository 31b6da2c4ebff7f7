"""Month-end reports and filings built from the published loan tables."""
