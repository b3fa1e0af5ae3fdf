"""Analytical reports on the warehouse.

Every report takes a ``location``: a stored warehouse, or a directory of source extracts to query
without loading them. Reports identify entities by business keys, never by surrogate keys.
"""
