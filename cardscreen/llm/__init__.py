"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Operators take and return DataFrames.  Extra columns of the input are
ignored unless an operator says that it carries them.
"""
