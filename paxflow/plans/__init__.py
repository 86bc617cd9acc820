"""End-to-end jobs and the named queries, each a function of
``(spark, data_dir)`` that reads the route tables in ``data_dir``."""
