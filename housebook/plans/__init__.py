"""Named queries over a data directory, callable from Python or the command line.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``output_dir``, which defaults to a scratch directory kept for the lifetime of the application.
"""
