"""Scalar functions composed from Spark built-ins so that they run inside the JVM.

Each function takes SQL expressions, usually column names, and returns a SQL expression. The results work in
``selectExpr``, ``F.expr`` and SQL statements, and keep plan construction fast even with hundreds of columns.
"""
