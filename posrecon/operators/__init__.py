"""Table-level operators of the reconciliation, from DataFrames to DataFrames."""
