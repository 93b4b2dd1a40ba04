"""Structured Streaming jobs that incrementally update tables as session events arrive.

Each job takes a SparkSession, an input directory and an output directory. By default it processes the available
files and stops; a later run with the same output directory processes only new files.

Events can arrive weeks late and must still be counted. The jobs therefore set no
watermark and retain their state for the whole term: use a new output directory for each term.
"""
