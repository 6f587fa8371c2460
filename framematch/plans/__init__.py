"""Batch jobs. Each takes a SparkSession and a data folder and returns its result as a DataFrame.

Jobs that write also take an ``output`` folder, which defaults to a new one in the shared folder. Each
module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
