"""Change data capture (CDC): the loan and application change queue, and the website post change feed."""
