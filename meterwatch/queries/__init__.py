"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries write any tables or models to a new directory under ``spark.checkpoint.dir``; call the
underlying job to choose the output path. Queries expressible in plain SQL have an independent
reference implementation (in DuckDB's dialect) next to them, and the tests compare the results.
"""
