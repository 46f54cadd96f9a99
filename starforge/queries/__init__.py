"""Entry points for running warehouse jobs on a directory of polled tables.

Each takes `(spark, source_dir)` and returns a DataFrame. Jobs that write tables use `warehouse_dir`
if provided, and otherwise a temporary warehouse in the shared directory.
"""
