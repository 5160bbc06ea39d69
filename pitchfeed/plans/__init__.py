"""Named plans. Each takes ``(spark, data_dir)``, runs one job or report on the tables in that directory, and returns
the result. Plans with an exact, deterministic result also have a DuckDB reference query named ``<PLAN>_SQL``.
"""
