"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs never modify the data directory. Output is written to ``work_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
