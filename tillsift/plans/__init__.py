"""Predefined queries and jobs over a directory of tables.

Each plan takes a SparkSession and the data directory, and returns a DataFrame. Plans that write
also accept an `output` directory and supersede its previous contents. If it is omitted, they use
a new directory in the cluster's shared storage.

Each `<name>_sql` module holds single-machine DuckDB reference queries for the plans in `<name>`.
The tests compare their results.
"""
