"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``starweave.llm.jobs`` applies each one to
a folder of landed tables.
"""
