"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to a directory of tables. Nothing
else in the library imports this package, so deployments can omit it.
"""
