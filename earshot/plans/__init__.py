"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take a `target` warehouse, defaulting to scratch storage that lasts for
the application's lifetime. The `sql` directory has plain SQL equivalents of most jobs.
"""
