"""Scalar and aggregate expressions.

Every function takes Spark SQL strings (column names or expressions) and returns Spark SQL
strings for use in ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. The tables here
have hundreds of derived columns, and a SQL string needs only one JVM call per column, whereas
``Column`` arithmetic needs several calls per operator.
"""
