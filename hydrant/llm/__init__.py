"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a thin
query over the stored ``documents`` or ``pages`` table.
"""
