"""Spark SQL expression builders that take and return SQL strings.

A rule sheet or suite expands to hundreds of expression nodes. SQL strings need a single JVM call
instead of one per node, and can be logged or pasted into a view. Identifiers and values from data
or config must always be escaped through ``quoting``.
"""
