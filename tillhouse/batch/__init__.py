"""Batch jobs over stored data. Each `*_job` function takes a SparkSession and its input and output locations.

Each run publishes complete tables, so a failed job can safely be rerun.
"""
