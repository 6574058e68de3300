"""Batch operators over landed tables: DataFrame in, DataFrame out, all Spark-side."""
