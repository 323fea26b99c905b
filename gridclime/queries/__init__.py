"""Entry points that run the jobs and reports against a data directory.

Every query takes `(spark, data_dir)` and returns a DataFrame. `data_dir` holds the tables defined in
`gridclime.sources.tables`. Jobs that persist output write to a new directory under `spark.checkpoint.dir`.

Constants ending in `_SQL` are DuckDB reference queries that compute the same result as simply as possible. The
tests compare each function with its reference query.
"""
