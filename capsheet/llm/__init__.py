"""Operators that prepare text corpora for language-model training.

Each module holds one operator and its query over the corpus tables; nothing else
in the package imports them. All of them take and return DataFrames.
"""
