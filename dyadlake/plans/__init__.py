"""Predefined jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

A job configures operators and applies them to its input tables. Read-only jobs also accept a lake
root as their input directory. Jobs that write tables take an optional `root`, which defaults to
a new subdirectory of the session's checkpoint directory.
"""
