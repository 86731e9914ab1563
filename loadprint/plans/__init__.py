"""End-to-end jobs and predefined queries over a directory of source tables.

Jobs (``run_*``) take their inputs and an output directory. Queries take ``(spark, data_dir)``; those that
write results also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The companion ``*_sql`` modules provide DuckDB SQL reference implementations
that the tests use to verify the query results.
"""
