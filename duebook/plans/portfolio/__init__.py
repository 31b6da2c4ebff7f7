"""Portfolio-level loan reports."""
