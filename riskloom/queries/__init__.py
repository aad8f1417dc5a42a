"""Predefined reports and jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; use the jobs in
``riskloom.plans`` and ``riskloom.streaming`` to choose the location. The ``*_sql`` modules hold
the equivalent DuckDB SQL queries, and the tests compare the results of both.
"""
