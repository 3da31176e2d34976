"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Operators that add columns preserve all other input columns and overwrite any existing column of the same name. Rows
are processed independently, so null or duplicate IDs never cause rows to be merged or dropped unless documented.
"""
