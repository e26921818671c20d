"""Runnable jobs and reports: each public function takes ``(spark, root)``, where ``root`` is a
folder of Parquet tables, and returns the job's result as a DataFrame."""
