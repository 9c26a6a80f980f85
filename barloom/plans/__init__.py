"""Ready-to-run queries, each a function of a session and the folder that holds the input tables.

A query that writes tables does so in a fresh scratch warehouse and returns what it wrote. Beside
each module stands one ending in `_sql` that states the same results in plain DuckDB SQL.
"""
