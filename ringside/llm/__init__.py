"""Operators that prepare text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
the operator's own outputs.  ``queries`` applies them to a folder of tables.
"""
