"""Predefined jobs that run on a folder of input tables (see :mod:`casemart.sources.datasets`).

Each takes ``(spark, sf_dir)`` and returns a DataFrame. Jobs that persist tables write them to a new folder under
``spark.checkpoint.dir`` and return the data read back from it. The ``*_sql`` modules define equivalent queries in
DuckDB SQL, and the tests compare the results.
"""
