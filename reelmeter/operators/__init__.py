"""Transformations from DataFrames to DataFrames.

None of them reads or writes a table. Some run jobs as soon as they are called, to check the size of
a lookup or to checkpoint a result that they use twice.
"""
