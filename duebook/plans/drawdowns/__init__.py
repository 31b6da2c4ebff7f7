"""Individual drawdowns on credit lines."""
