"""Tables maintained incrementally with Structured Streaming.

None of these streams use a watermark: backdated legs and changes that arrive a month late must still be processed.
"""
