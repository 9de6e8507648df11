"""Spark SQL expression builders.

They take and return SQL strings, so feature definitions are plain constants that need no SparkSession, and a
table with hundreds of features needs only one JVM call per column. Use them with ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``.
"""
