"""Operators that prepare text, page and embedding tables for model training.

Each module holds one operator; ``queries`` applies them to the tables of a
data folder.  Nothing outside this package imports it.
"""
