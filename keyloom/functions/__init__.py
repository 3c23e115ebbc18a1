"""SQL expression builders based on Spark's built-in functions.

Each function takes and returns Spark SQL strings for use with ``selectExpr``, ``where`` or ``functions.expr``.
A SQL string needs one JVM call per column, whereas a ``Column`` tree needs several calls per node. On these wide
tables, that overhead adds up to a second of planning time for every job or micro-batch.
"""
