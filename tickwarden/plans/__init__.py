"""Predefined queries and jobs over a directory of landed tables, each taking ``(spark, data_dir)``.

Plans that write output use a new scratch directory and return the data read back from it. For
results expressible in SQL, ``sql/`` holds an independent DuckDB query that tests compare against.
"""
