"""Predefined queries: functions that take a session and a data directory and return a DataFrame.

The directory holds the tables in ``martflow.sources.tables`` and is never modified. Queries that
run a job write to the shared workspace and return the stored output, which lasts for the session.

Each query with an exact result has a matching ``*_SQL`` constant: a simple DuckDB reference query
over views named after the tables. The tests compare the two results.
"""
