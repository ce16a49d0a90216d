"""Built-in jobs that run on a directory of stored tables.

Every job takes a SparkSession and that directory, and returns its result as a DataFrame. Jobs that also write
files take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``.sql`` file next to each job is an independent reference implementation, and the tests compare the two.
"""
