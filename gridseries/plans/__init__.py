"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns its main DataFrame. Jobs that write
files also take ``output_dir``. A job's transformations are defined alongside it, as is a reference
``.sql`` file where the result can be expressed in plain DuckDB SQL; the tests compare the two outputs.
"""
