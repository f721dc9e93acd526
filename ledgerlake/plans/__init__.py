"""Whole jobs over a folder of input tables: each function takes ``(spark, root)`` and returns the
published table or report as a DataFrame, writing to the warehouse store where the job keeps a
table."""
