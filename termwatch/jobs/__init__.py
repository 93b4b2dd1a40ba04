"""Batch jobs that write tables. Each takes a Spark session, a delivery's input directory and an output directory.

If no output directory is given, a job writes to a scratch directory that lasts for the lifetime of the Spark
application. Each job's return value is read back from its written output.
"""
