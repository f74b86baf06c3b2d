"""Operators that prepare text corpora for training language models.

Each operator is a module of DataFrame transformations; ``jobs`` applies them to the landed tables.
Operators that add columns overwrite existing columns of the same name and preserve the rest.
Nothing else in the library depends on this subpackage.
"""
