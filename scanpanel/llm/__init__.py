"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
takes its column names and limits as parameters. ``jobs`` applies them to the
tables of a corpus folder. Nothing else in the library imports this package.
"""
