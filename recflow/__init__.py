"""recflow: recommendation analytics on Spark.

Operators take and return DataFrames.  Jobs named ``*_job`` take a
``SparkSession`` and the folder holding the input tables, read what they
need and return the result DataFrame.
"""

__all__ = ["session"]
