"""Parquet lake tables and the Spark jobs that append to, merge into and compact them."""
