"""Jobs and reports over the raw tables.

Each job has a pure DataFrame function and a `run_*` entry that takes a
SparkSession and a folder holding one Parquet dataset per table.
"""
