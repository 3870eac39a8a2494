"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Unless an operator says otherwise, it returns every
input row with all its columns, an input column that has the name of a result column is replaced, a null
text counts as empty, and an empty table gives an empty result.
"""
