"""Predefined queries over a data folder: each takes `(spark, data_dir)` and returns a DataFrame.

Queries use the library's default settings. Any tables they write go to the application's
working directory; to keep the tables, call the job directly or use the CLI.
"""
