"""Job entry points over a directory of Parquet tables: `query(spark, data_dir) -> DataFrame`.

Queries that write output take a `target` directory, which defaults to a new one under the
session's shared directory. Each `*_sql` module is an unoptimized DuckDB SQL reference
implementation of the corresponding query module, and the tests compare their results.
"""
