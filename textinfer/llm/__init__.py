"""Operators that turn a raw corpus into training data for language models.

Inputs have an integer id column and a text column, both with configurable names. Per-document
operators append one struct column and preserve all rows. Cross-document operators return a
separate DataFrame and read no other columns, which avoids column name collisions.
"""
