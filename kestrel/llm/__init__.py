"""Preparation of text corpora for training language models.

Each module holds one operation on DataFrames and can be used on its own;
:mod:`kestrel.llm.queries` applies them to the tables of a data folder.
"""
