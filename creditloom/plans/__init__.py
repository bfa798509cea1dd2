"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables accept `output_dir`. If it is omitted, they write to a temporary
directory that exists for the lifetime of the application.
"""
