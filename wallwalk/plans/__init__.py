"""Built-in jobs. Each takes a SparkSession and the directory of the fleet's tables, and returns a DataFrame.

Jobs that write output also take ``out``, the output root. Each execution adds a version there that supersedes the
previous one (see ``wallwalk.sources.versions``). ``out`` defaults to a new directory under ``spark.checkpoint.dir``.
"""
