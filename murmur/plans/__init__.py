"""Runnable jobs of the form ``job(spark, tables_dir) -> DataFrame`` and the main streaming job."""
