"""The combined intraday run, and the source table layout that keeps its batches efficient."""
