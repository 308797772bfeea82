"""Readers for the input tables and feeds, and the Parquet stores the jobs write to."""
