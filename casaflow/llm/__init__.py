"""Operators for preparing training text: search, deduplication, scoring, mixing, sharding, packing.

Nothing else in the library imports this subpackage.
"""
