"""Runnable jobs: each takes a SparkSession and the folder of delivery tables.

Jobs that need a fact table create a fresh one under the shared folder named by
spark.checkpoint.dir, load it the way the production job does, and return a
DataFrame over the result.
"""
