"""Predefined queries. Each takes a Spark session and the directory of the input tables.

They run the library's operators and jobs on those tables. Anything a query writes goes to a
temporary directory under `spark.checkpoint.dir`; to persist outputs, run the jobs in `plans` and
`streaming` on your own directory.

The `*_sql` modules provide equivalent DuckDB SQL, used as reference implementations in the tests.
"""
