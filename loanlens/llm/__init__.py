"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take and return DataFrames. ``jobs`` applies each one to a directory of tables.
"""
