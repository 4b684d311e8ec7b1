"""Ready-to-run jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that also write tables, models or reports take an `output_dir` and write a new run there. If it is omitted,
they write to a new directory under `spark.checkpoint.dir`.
"""
