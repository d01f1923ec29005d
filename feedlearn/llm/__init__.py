"""Operators for preparing language-model training data at scale.

Each module holds one operator on DataFrames; ``queries`` applies them to the
document, page and embedding tables. Nothing else in the library uses this
subpackage.
"""
