"""Predefined queries over an airline's data lake, each a function of ``(spark, lake_dir)``.

``lake_dir`` holds one ``<table>.parquet`` per table (see ``tables``). A plan binds operators to
tables and settings. Plans that write files take an ``output_dir``, defaulting to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules hold DuckDB queries that validate the plans.
"""
