"""SQL expression builders based on Spark's built-in functions.

Each takes column names or SQL expressions and returns a SQL expression, for use in `selectExpr`,
`where`, `F.expr`, `spark.sql` or a model's configuration. No active SparkSession is required.
"""
