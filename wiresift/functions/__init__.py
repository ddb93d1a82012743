"""Row-level Spark SQL expression builders.

Each function takes and returns SQL strings, so the expressions are composable and work in `selectExpr`, `expr`,
`spark.sql` and streaming queries. All of them are evaluated in the JVM.
"""
