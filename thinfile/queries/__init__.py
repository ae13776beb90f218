"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that persist tables or models also take `output`, the warehouse location, which defaults to a new
temporary directory. Each query module has a matching `_sql` module that defines the expected results in DuckDB SQL.
"""
