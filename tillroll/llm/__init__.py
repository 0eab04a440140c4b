"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`tillroll.llm.jobs` applies them to the corpus
tables.  Nothing else in the library imports this package.
"""
