"""Jobs: each reads a capture folder and returns one result DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
capture tables. Jobs with a reference SQL statement (DuckDB dialect, over the
same tables registered as views) keep it as a constant beside the job; the
tests run both and compare.
"""
