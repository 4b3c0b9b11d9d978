"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Each operator takes DataFrames, reads only the columns it specifies, and ignores all others. ``jobs`` applies
the operators to stored tables.
"""
