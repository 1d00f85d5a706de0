"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the operators and jobs on the tables of one data directory (see ``sources.dataset``).
Queries that write output use a new scratch directory and never modify the data directory.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, over views named after the
directory's files. The tests check that both produce the same results.
"""
