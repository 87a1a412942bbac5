"""Preparation of text, page and vector corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing outside this package imports it.
"""
