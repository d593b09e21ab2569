"""Gene, sample and assembly jobs composed from the operators.

Each ``run_*`` function takes a ``SparkSession`` and the folder holding the input
tables as ``<name>.parquet`` and returns the job's result as a DataFrame.
"""
