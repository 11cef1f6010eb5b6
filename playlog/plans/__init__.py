"""End-to-end jobs, and runners that apply them to a folder of raw tables.

Each ``run_*`` function takes ``(spark, tables_dir)`` and returns the job's
result as a DataFrame; jobs that store tables write under the session's
checkpoint folder.  ``reference_sql`` states the results as DuckDB SQL over
the raw tables, for tests.
"""
