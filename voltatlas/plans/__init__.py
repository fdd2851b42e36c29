"""Batch jobs, organised by subject area.

A job is a function that takes a session and an input location and returns a DataFrame. Jobs that write
data also take an output directory, which defaults to a new one under ``spark.checkpoint.dir``.
The ``.sql`` file named after each job is a reference implementation that the tests compare against.
"""
