"""Generic DataFrame operators that take column names as parameters and contain no clinical logic.

All are designed for skewed inputs, where one key may account for a large fraction of the rows.
"""
