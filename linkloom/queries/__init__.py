"""Predefined queries over a stored catalogue. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write data use a new scratch directory, so they preview a job's output without
modifying a real store or index. Use ``linkloom.jobs`` to run the same jobs on your own paths.
"""
