"""Named jobs over a folder of tables.

Each job takes ``(spark, base_dir)`` (plus keyword parameters with defaults)
and returns a DataFrame.  Jobs that write tables write below the session's
work folder and return what they read back.  Where a job's result can be
stated in SQL, the module holds that statement as a constant named after
the job, written for DuckDB over the same tables; tests compare the two.
"""
