"""Operators that prepare text, page and vector tables for training data.

Each module holds one operator that takes and returns DataFrames;
:mod:`linkforge.llm.queries` applies them to whole stored tables.
"""
