"""Row-level business logic as Spark SQL expressions.

Functions take and return SQL expression strings, for use in `where`, `selectExpr`, `F.expr` or
`spark.sql`. Spark receives a whole expression in one call, which keeps the wide report plans
quick to build, and everything compiles to built-in functions.
"""
