"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output, or read another job's output, also take `output_dir`.
"""
