"""Training-data operators: deduplication, selection, formatting and packing of text corpora.

Nothing else in the library imports this package.
"""
