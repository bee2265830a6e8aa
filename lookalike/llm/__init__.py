"""Operators for preparing language-model training data: filters, deduplication, search and mixing.

Each module holds one operator with its own general interface; ``queries`` applies them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
