"""Ready-to-run jobs.

A job is a function that takes ``(spark, data_dir)``, reads tables from the data directory and returns a DataFrame.
Jobs that write output also take ``out``, the directory for their tables, exports and checkpoints. It defaults to
a new directory under ``spark.checkpoint.dir``.

A ``<topic>_sql.py`` module next to ``<topic>.py`` provides reference implementations in single-node SQL (DuckDB).
These queries document the business rules, and the tests compare job output against them.
"""
