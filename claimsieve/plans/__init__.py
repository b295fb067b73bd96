"""Batch jobs: each reads its tables from a directory, applies operators and returns a DataFrame.

All jobs are called as ``job(spark, data_dir)``. Configurable jobs take ``settings``; jobs that write
output take ``out_dir`` and overwrite their own tables under it. Without ``out_dir`` they write to a
per-application directory under ``spark.checkpoint.dir``.

Where a job can be expressed in SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query.
"""
