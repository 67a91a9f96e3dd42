"""The jobs, by subject.

In each package, `jobs.py` holds the entry points, which take a session and the tables' locations. The other
modules hold the logic as functions from DataFrames to a DataFrame, and the `.sql` files state the same results
in plain SQL.
"""
