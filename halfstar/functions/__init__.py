"""Native column expressions, all evaluated in the JVM.

Inputs are column names or SQL strings. Helpers ending in ``_sql`` also return SQL strings: a model comparison
needs hundreds of expressions, and Spark parses those far faster than Python can build them as Columns.
"""
