"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls. They read the input tables,
run the models from `feedmart.plans`, write what the job must write below
the shared folder (`spark.checkpoint.dir`), and return the result as a
DataFrame for the caller to inspect or save.
"""
