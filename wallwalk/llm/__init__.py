"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``jobs`` applies them to a data folder. Nothing else in the library
depends on this package.

A *word* is a sequence of characters other than ASCII whitespace. Null text is treated as an empty string.
"""
