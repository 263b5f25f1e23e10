"""Operators that prepare text for training language models.

Each module holds one operator that takes a DataFrame with a text column;
:mod:`fleetstream.llm.queries` applies them to the stored tables.
"""
