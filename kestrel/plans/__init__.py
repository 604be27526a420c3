"""Runnable queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder with one Parquet table per raw input (see
:mod:`kestrel.plans.tables`).  Modules group the queries by subject and hold
reference SQL for the exactly-defined ones.
"""
