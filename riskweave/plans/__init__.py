"""Complete jobs.

``workflow`` goes from CSV files to a submission. The other modules hold ready-made queries that
take a session and a folder of Parquet tables. Those that store something also take an ``output``
path, by default a fresh one in the shared folder. A module named ``*_sql`` states the results of its
neighbour in plain DuckDB SQL, which the tests compare the queries with.
"""
