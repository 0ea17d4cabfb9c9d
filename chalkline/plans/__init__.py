"""Runnable jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. If omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
