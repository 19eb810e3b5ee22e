"""Jobs: pipelines that read the input tables and build, check or update results.

Each public ``*_job``-style function here takes ``(spark, data_dir)`` where
``data_dir`` holds the input tables as ``<name>.parquet``, and returns a DataFrame.
"""
