"""A vehicle fleet data warehouse built with Tidemark.

Each model and report is a function that takes a SparkSession and the source data directory and
returns its result. Functions that persist tables also accept a ``warehouse`` directory. If it is
omitted, they perform a trial run in a new scratch directory.
"""
