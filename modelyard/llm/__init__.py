"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, null text is treated as empty,
words are delimited by ASCII whitespace, and output columns overwrite input columns with the same name.
"""
