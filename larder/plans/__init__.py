"""Named batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that write data also take ``output``, which defaults to shared scratch space.
"""
