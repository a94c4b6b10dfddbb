"""Batch jobs over stored tables. Each job takes ``(spark, tables_dir)`` plus
keyword parameters and returns its result as a DataFrame."""
