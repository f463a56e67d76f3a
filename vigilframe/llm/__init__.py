"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, with the id and
text columns given by name. ``queries`` applies them to a folder of Parquet tables.
"""
