"""Jobs: each takes a SparkSession and the folder of input tables and returns a DataFrame.

Jobs that store results take an optional ``out_dir``; by default they write to a
fresh folder under ``spark.checkpoint.dir``.
"""
