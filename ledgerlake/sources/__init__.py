"""Readers for the warehouse's raw inputs and the versioned Parquet store."""
