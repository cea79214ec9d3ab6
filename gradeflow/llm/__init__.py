"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. `queries` applies each operator to a whole table.
"""
