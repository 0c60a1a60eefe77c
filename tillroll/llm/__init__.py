"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; :mod:`tillroll.llm.jobs` applies
them to the ``documents`` and ``conversations`` tables of an input folder.
"""
