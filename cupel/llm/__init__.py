"""Prepare a text corpus for language-model training: filtering, deduplication and packing.

Each operator reads only the columns it names and returns a fixed set of columns, so extra input
columns have no effect, regardless of their names. Nothing else in Cupel imports this package.
"""
