"""Batch jobs. Each takes a SparkSession and an input location, `data`, and returns its result.

Jobs that write tables also take an output location, `out`. It defaults to a new folder in the
shared scratch space, so a trial run never modifies a production table.
"""
