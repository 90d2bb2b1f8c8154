"""Runnable jobs and queries.  Query functions take ``(spark, tables_dir)``."""
