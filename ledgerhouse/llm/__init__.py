"""Prepare text for training language models: extract, filter, deduplicate, mix and tokenize it.

Each operator reads the columns listed in its docstring and ignores all others, regardless of their
names. Reporting operators return one row per input row with a fixed schema. Filtering and mixing
operators return the input columns unchanged.
"""
