"""DataFrame -> DataFrame operators.

Each operator is a plain function over DataFrames with column names and
configuration as arguments.  They work unchanged on batch and streaming
DataFrames unless their docstring says otherwise.
"""
