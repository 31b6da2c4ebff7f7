"""Spark SQL expression builders.

Each function takes and returns SQL expression strings. The wide tables have hundreds of expressions,
and Spark parses a string in a single JVM call, whereas building a `Column` takes several calls per node.
The expressions never fail on invalid input and do not depend on the session time zone.
"""
